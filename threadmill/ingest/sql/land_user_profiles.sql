-- uses: build_issues, build_comments
WITH people AS (
    SELECT login, bool_or(posted) AS is_poster, bool_or(NOT posted) AS is_commenter,
           'user_detail_' || login || '.json' AS file_name
    FROM (SELECT issue_user_login AS login, true AS posted FROM build_issues
          UNION SELECT comment_user_login, false FROM build_comments)
    WHERE login IS NOT NULL GROUP BY login
)
SELECT login, is_poster, is_commenter, file_name,
       'https://api.tracker.example.com/users/' || login AS url,
       CASE bool_or(is_good) WHEN true THEN 'ok' WHEN false THEN 'error' ELSE 'missing' END
           AS status,
       arg_max(fetch_id, (fetched_at, fetch_id)) FILTER (is_good) AS fetch_id
FROM people LEFT JOIN (FROM landed_files WHERE kind = 'profile') USING (file_name)
GROUP BY login, is_poster, is_commenter, file_name
