-- uses: current_issues
WITH labelled AS (
    SELECT *, count(*) OVER (PARTITION BY repo, label) AS n
    FROM (SELECT repo, number, unnest(list_distinct(label_names)) AS label FROM current_issues)
)
SELECT repo, a.label AS label_a, b.label AS label_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * n_issues / (a.n * b.n) AS lift
FROM labelled a JOIN labelled b USING (repo, number)
JOIN (SELECT repo, count(*) AS n_issues FROM current_issues GROUP BY repo) USING (repo)
WHERE a.label < b.label GROUP BY repo, a.label, b.label, a.n, b.n, n_issues
