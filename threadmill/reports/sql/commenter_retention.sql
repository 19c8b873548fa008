-- uses: current_comments
WITH active AS (
    SELECT repo, login, date_trunc('quarter', created_at AT TIME ZONE 'UTC')::DATE AS quarter,
           min(quarter) OVER (PARTITION BY repo, login) AS cohort
    FROM current_comments WHERE login IS NOT NULL AND NOT by_bot
), cohorts AS (
    SELECT repo, cohort, count(DISTINCT login) AS cohort_size FROM active GROUP BY ALL
)
SELECT repo, cohort, date_diff('quarter', cohort, quarter)::INT AS quarters_later,
       count(DISTINCT login) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM active JOIN cohorts USING (repo, cohort) GROUP BY repo, cohort, quarters_later, cohort_size
