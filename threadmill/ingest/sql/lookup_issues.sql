-- uses: current_issues
SELECT repo, number, issue_id IS NOT NULL AS found, title, state, login
FROM (SELECT DISTINCT repo, 874::BIGINT AS number FROM issues)
LEFT JOIN (FROM current_issues WHERE NOT by_bot) USING (repo, number)
