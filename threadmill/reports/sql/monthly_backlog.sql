-- uses: current_issues
WITH lives AS (
    SELECT repo, date_trunc('month', created_at AT TIME ZONE 'UTC') AS opened,
           CASE WHEN state = 'closed' AND closed_at IS NOT NULL
               THEN date_trunc('month', greatest(created_at, closed_at) AT TIME ZONE 'UTC') END
                   AS closed
    FROM current_issues
), months AS (
    SELECT repo,
           unnest(generate_series(min(opened), max(greatest(opened, closed)), INTERVAL 1 MONTH))
               AS month
    FROM lives GROUP BY repo
)
SELECT repo, month::DATE AS month,
       count(*) FILTER (opened = month) AS n_opened, count(*) FILTER (closed = month) AS n_closed,
       count(*) FILTER (opened <= month) - count(*) FILTER (closed <= month) AS backlog
FROM months JOIN lives USING (repo) GROUP BY ALL
