-- uses: posts
SELECT repo, login, count(*) FILTER (is_issue) AS n_issues,
       count(*) FILTER (NOT is_issue) AS n_comments,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM posts WHERE login IS NOT NULL GROUP BY ALL
