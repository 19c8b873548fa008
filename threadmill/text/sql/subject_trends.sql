-- The subjects are those of the offline stand-in model.
-- uses: current_issues
SELECT coalesce(nullif(lower(regexp_extract(title, '[A-Za-z0-9]+')), ''), '(none)') AS subject,
       date_trunc('quarter', created_at AT TIME ZONE 'UTC')::DATE AS quarter,
       count(*) AS n_issues, count(*) FILTER (state = 'open') AS n_open,
       count(DISTINCT repo) AS n_repos,
       coalesce(sum(reactions.total_count), 0)::BIGINT AS reactions,
       count(*) / sum(count(*)) OVER (PARTITION BY quarter) AS share
FROM current_issues WHERE NOT by_bot GROUP BY subject, quarter
