-- uses: landed_issues
SELECT repo, number, fetch_id, title, issue_text, issue_user_login, state, label_names, n_comments,
       issue_updated_at AS updated_at
FROM landed_issues
