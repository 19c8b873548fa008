-- Every fetch of every comment, with the number of its issue.
SELECT *, author.login AS login,
       coalesce(author.login IN ('dependabot[bot]', 'GPUtester', 'github-actions[bot]'), false)
           AS by_bot,
       TRY_CAST(split_part(split_part(html_url, '/', 7), '#', 1) AS BIGINT) AS number
FROM issue_comments
