-- uses: current_issues
SELECT repo, number, title, body AS issue_text, login AS issue_user_login, label_names, locked,
       comments AS n_comments, created_at AS issue_created_at,
       reactions.total_count AS issue_reactions_total_count
FROM current_issues
