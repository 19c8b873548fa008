-- uses: landed_issues
SELECT * EXCLUDE (fetch_id, fetched_at),
       nullif(lower(regexp_extract(title, '[A-Za-z0-9]+')), '') AS title_subject
FROM landed_issues
