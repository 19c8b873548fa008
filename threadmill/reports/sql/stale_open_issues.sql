-- uses: current_issues, current_comments
WITH threads AS (
    SELECT repo, number, title, max(greatest(i.created_at, c.created_at)) AS last_activity_at,
           count(comment_id) AS n_comments
    FROM current_issues i LEFT JOIN (FROM current_comments WHERE NOT by_bot) c USING (repo, number)
    WHERE state = 'open' GROUP BY ALL
)
SELECT repo, number, title, last_activity_at,
       floor((epoch_us(latest) - epoch_us(last_activity_at)) / 86400e6)::INT
           AS idle_days, n_comments
FROM threads, (SELECT max(fetched_at) AS latest FROM issues)
WHERE idle_days >= 180
