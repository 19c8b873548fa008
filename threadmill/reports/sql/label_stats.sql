-- uses: current_issues
SELECT repo, label, count(*) AS n_issues, count(*) FILTER (state = 'open') AS n_open,
       coalesce(sum(comments), 0)::BIGINT AS n_comments,
       coalesce(sum(reactions.total_count), 0)::BIGINT AS reactions,
       median((epoch_us(closed_at) - epoch_us(created_at)) / 1e6) FILTER (state = 'closed')
           AS median_close_seconds
FROM (SELECT *, unnest(coalesce(nullif(list_distinct(label_names), []), ['(none)'])) AS label
      FROM current_issues)
GROUP BY ALL
