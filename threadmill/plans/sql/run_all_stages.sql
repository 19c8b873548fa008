-- uses: land_issue_details, build_issues, build_comments, build_users
SELECT number, title, issue_text, label_names, issue_user_login, author_association,
       iu.name AS issue_user_name,
       iu.company AS issue_user_company,
       iu.name_company AS issue_user_name_company,
       iu.email AS issue_user_email,
       iu.followers AS issue_user_followers,
       iu.location AS issue_user_location,
       iu.location_lat AS issue_user_location_lat,
       iu.location_lon AS issue_user_location_lon,
       issue_created_at, issue_updated_at, COLUMNS('^issue_reactions_.*'),
       n_comments, comment_text, comment_user_login,
       cu.name AS comment_user_name,
       cu.company AS comment_user_company,
       cu.name_company AS comment_user_name_company,
       cu.email AS comment_user_email,
       cu.followers AS comment_user_followers,
       cu.location AS comment_user_location,
       cu.location_lat AS comment_user_location_lat,
       cu.location_lon AS comment_user_location_lon,
       comment_created_at, comment_updated_at, COLUMNS('^comment_reactions_.*'),
       repo, comment_id
FROM build_issues
SEMI JOIN (FROM land_issue_details WHERE status = 'ok') USING (repo, number)
JOIN build_comments USING (repo, number)
JOIN build_users iu ON iu.login = issue_user_login
JOIN build_users cu ON cu.login = comment_user_login
WHERE iu.login NOT IN ('dependabot[bot]', 'GPUtester', 'github-actions[bot]')
  AND cu.login NOT IN ('dependabot[bot]', 'GPUtester', 'github-actions[bot]')
