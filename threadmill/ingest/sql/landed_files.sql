-- The saved files of all kinds. doc is null unless the payload is JSON.
WITH files AS (
    SELECT 'issue' AS kind, * FROM issue_files
    UNION ALL SELECT 'comment', * FROM comment_files
    UNION ALL SELECT 'profile', * FROM profile_files
), parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM files
)
SELECT *,
       coalesce(CASE kind
           WHEN 'issue' THEN json_type(doc, '$.number') IN ('BIGINT', 'UBIGINT')
           WHEN 'comment' THEN json_type(doc) = 'ARRAY'
           ELSE json_type(doc, '$.login') = 'VARCHAR'
       END, false) AS is_good,
       NOT is_good AND coalesce(json_type(doc, '$.message') = 'VARCHAR', false) AS is_error_body
FROM parsed
