-- uses: current_issues, current_comments
WITH replies AS (
    SELECT i.repo, i.number, c.login, c.created_at, comment_id, c.author_association,
           floor((epoch_us(c.created_at) - epoch_us(i.created_at)) / 1e6)::BIGINT AS wait
    FROM current_issues i LEFT JOIN current_comments c
        ON c.repo = i.repo AND c.number = i.number AND c.created_at >= i.created_at
        AND c.login IS NOT NULL AND c.login IS DISTINCT FROM i.login AND NOT c.by_bot
)
SELECT repo, number, first(login ORDER BY created_at, comment_id) AS responder,
       min(wait) AS wait_seconds,
       min(wait) FILTER (author_association IN ('OWNER', 'MEMBER', 'COLLABORATOR'))
           AS maintainer_wait_seconds
FROM replies GROUP BY ALL
