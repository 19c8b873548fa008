-- uses: issue_with_comments
SELECT repo, comment_user_name_company AS name_company,
       count(DISTINCT number) AS n_issues, count(DISTINCT comment_user_login) AS n_logins
FROM issue_with_comments GROUP BY ALL
