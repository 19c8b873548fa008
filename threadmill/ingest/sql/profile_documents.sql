-- Every good profile document, with its display label and coordinates.
-- uses: landed_files, places
WITH profiles AS (
    SELECT repo, file_name, fetch_id, fetched_at, doc ->> '$.login' AS login,
           IF(json_type(doc, '$.name') = 'VARCHAR', doc ->> '$.name', NULL) AS name,
           IF(json_type(doc, '$.email') = 'VARCHAR', doc ->> '$.email', NULL) AS email,
           IF(json_type(doc, '$.company') = 'VARCHAR', doc ->> '$.company', NULL) AS company,
           IF(json_type(doc, '$.location') = 'VARCHAR', doc ->> '$.location', NULL) AS location,
           TRY_CAST(doc ->> '$.followers' AS BIGINT) AS followers
    FROM landed_files WHERE kind = 'profile' AND is_good
)
SELECT repo, file_name, fetch_id, fetched_at, login, name, email, company,
       coalesce(name, 'None') || ' (' || coalesce(company, 'None') || ')' AS name_company,
       location, lat AS location_lat, lon AS location_lon, followers
FROM profiles LEFT JOIN places ON place_key = lower(trim(location, ' '))
