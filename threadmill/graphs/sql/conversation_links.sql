-- How often one person commented on the issues of another, in each repo.
-- uses: current_issues, current_comments
SELECT repo, c.login AS src, i.login AS dst, count(*) AS weight
FROM current_comments c JOIN current_issues i USING (repo, number)
WHERE c.login <> i.login AND NOT c.by_bot AND NOT i.by_bot GROUP BY ALL
