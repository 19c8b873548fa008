-- uses: current_issues, current_comments
SELECT repo, role, row_number() OVER (PARTITION BY repo, role ORDER BY login) - 1 AS position, login
FROM (SELECT repo, 'poster' AS role, login FROM current_issues
      UNION SELECT repo, 'commenter', login FROM current_comments)
WHERE login IS NOT NULL
