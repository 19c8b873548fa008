-- uses: landed_issues, landed_comments
WITH wanted AS (
    SELECT repo, number, n_comments AS n_declared,
           printf('issue_comment_%05d.json', TRY_CAST(split_part(comments_url, '/', -2) AS BIGINT))
               AS file_name
    FROM landed_issues
), resolved AS (
    SELECT repo, number, file_name,
           CASE bool_or(is_good) WHEN true THEN 'ok' WHEN false THEN 'error' ELSE 'missing' END
               AS status,
           arg_max(fetch_id, (fetched_at, fetch_id)) FILTER (is_good) AS fetch_id, n_declared
    FROM wanted LEFT JOIN (FROM landed_files WHERE kind = 'comment') USING (repo, file_name)
    GROUP BY repo, number, file_name, n_declared
), sizes AS (
    SELECT fetch_id, count(DISTINCT comment_id) AS n FROM landed_comments GROUP BY fetch_id
)
SELECT resolved.*, CASE WHEN status = 'ok' THEN coalesce(n, 0) END AS n_landed,
       coalesce(n_landed < n_declared, false) AS is_short
FROM resolved LEFT JOIN sizes USING (fetch_id)
