-- uses: current_issues
SELECT repo, row_number() OVER (PARTITION BY repo ORDER BY number) - 1 AS position, number, title
FROM current_issues WHERE NOT by_bot
QUALIFY position IN (0, 4)
