-- uses: issue_with_comments
SELECT repo, label_names, count(DISTINCT number) AS n_issues, count(*) AS n_rows
FROM issue_with_comments GROUP BY ALL
