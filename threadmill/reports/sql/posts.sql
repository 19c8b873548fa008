-- The current issues and comments in one list.
-- uses: current_issues, current_comments
SELECT repo, login, by_bot, author.type AS author_type, author_association, created_at,
       reactions.total_count AS reactions, true AS is_issue
FROM current_issues
UNION ALL
SELECT repo, login, by_bot, author.type, author_association, created_at,
       reactions.total_count, false
FROM current_comments
