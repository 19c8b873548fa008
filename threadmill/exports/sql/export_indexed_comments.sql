-- uses: current_comments
SELECT comment_id,
       row_number() OVER (ORDER BY repo, number, created_at, comment_id) - 1 AS row_index,
       row_number() OVER (PARTITION BY repo ORDER BY number, created_at, comment_id) - 1
           AS repo_index,
       repo, number, login AS comment_user_login, created_at AS comment_created_at
FROM current_comments WHERE number IS NOT NULL
