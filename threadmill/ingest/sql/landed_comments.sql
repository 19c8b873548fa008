-- The elements of all good threads.
-- uses: landed_files
SELECT *,
       CASE WHEN json_type(element, '$.id') IN ('BIGINT', 'UBIGINT')
           THEN (element ->> '$.id')::BIGINT END AS comment_id,
       TRY_CAST(split_part(split_part(element ->> '$.html_url', '/', 7), '#', 1) AS BIGINT)
           AS number
FROM (
    SELECT repo, file_name, fetch_id, fetched_at,
           unnest(doc -> '$[*]') AS element, generate_subscripts(doc -> '$[*]', 1) AS place
    FROM landed_files WHERE kind = 'comment' AND is_good
)
