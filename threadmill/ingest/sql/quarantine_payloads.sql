-- uses: landed_files
SELECT kind, fetch_id, repo, file_name, fetched_at,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN NOT json_valid(payload) THEN 'malformed'
            WHEN is_error_body THEN 'error_body' ELSE 'wrong_shape' END AS reason,
       CASE WHEN is_error_body THEN doc ->> '$.message' END AS message,
       CASE WHEN is_error_body THEN doc ->> '$.status' END AS status
FROM landed_files WHERE NOT is_good
