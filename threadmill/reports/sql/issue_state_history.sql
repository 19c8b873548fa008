WITH fetches AS (
    SELECT DISTINCT repo, number, fetched_at, state, title,
           list_sort(list_distinct(coalesce([label.name FOR label IN labels], []))) AS label_names
    FROM issues
), marked AS (
    SELECT *, (state, title, label_names) IS DISTINCT FROM lag((state, title, label_names)) OVER (
        PARTITION BY repo, number ORDER BY fetched_at) AS is_new
    FROM fetches
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY repo, number ORDER BY fetched_at)::INT AS version
    FROM marked
)
SELECT repo, number, version, state, title, label_names, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY repo, number ORDER BY version) AS valid_to,
       count(*) AS n_fetches
FROM numbered GROUP BY repo, number, version, state, title, label_names
