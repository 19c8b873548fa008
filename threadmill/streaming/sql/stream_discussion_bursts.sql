-- uses: comment_fetches
WITH marked AS (
    SELECT *, created_at - INTERVAL 6 HOUR >= lag(created_at) OVER (
        PARTITION BY repo, number ORDER BY created_at) AS after_pause
    FROM (SELECT DISTINCT repo, number, comment_id, created_at FROM comment_fetches)
    WHERE number IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY repo, number ORDER BY created_at) AS session
    FROM marked
)
SELECT repo, number, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS n_comments
FROM numbered GROUP BY repo, number, session HAVING n_comments >= 3
