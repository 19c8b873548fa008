-- uses: current_issues, current_comments, current_profiles
SELECT repo,
       CASE WHEN number IS NULL THEN 'bad_url' WHEN c.by_bot THEN 'bot_comment'
            WHEN i.issue_id IS NULL THEN 'no_issue' WHEN i.by_bot THEN 'bot_issue'
            WHEN iu.login IS NULL THEN 'no_issue_profile'
            WHEN cu.login IS NULL THEN 'no_comment_profile' ELSE 'kept' END AS outcome,
       count(*) AS n_comments, count(DISTINCT number) AS n_threads
FROM current_comments c
LEFT JOIN current_issues i USING (repo, number)
LEFT JOIN current_profiles iu ON iu.login = i.login
LEFT JOIN current_profiles cu ON cu.login = c.login
GROUP BY ALL
