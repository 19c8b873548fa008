-- uses: posts
SELECT repo, login, by_bot AS is_listed, count(*) FILTER (is_issue) AS n_issues,
       count(*) FILTER (NOT is_issue) AS n_comments,
       count(*) / sum(count(*)) OVER (PARTITION BY repo) AS share
FROM posts GROUP BY repo, login, by_bot
QUALIFY by_bot OR ends_with(login, '[bot]')
    OR login IN (SELECT login FROM posts WHERE author_type = 'Bot')
