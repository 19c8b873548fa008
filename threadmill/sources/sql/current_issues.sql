-- The last fetch of each issue.
SELECT *, author.login AS login,
       coalesce(author.login IN ('dependabot[bot]', 'GPUtester', 'github-actions[bot]'), false)
           AS by_bot,
       coalesce([label.name FOR label IN labels], []) AS label_names
FROM issues
QUALIFY row_number() OVER (PARTITION BY repo, number ORDER BY fetched_at DESC) = 1
