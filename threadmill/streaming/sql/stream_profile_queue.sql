SELECT login, 'https://api.tracker.example.com/users/' || login AS url,
       'user_detail_' || login || '.json' AS file_name
FROM (SELECT author.login AS login FROM issues
      UNION SELECT author.login FROM issue_comments
      EXCEPT SELECT login FROM user_profiles)
WHERE login IS NOT NULL
