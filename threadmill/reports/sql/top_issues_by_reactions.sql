-- uses: current_issues, current_comments
WITH scored AS (
    SELECT repo, number, title, coalesce(max(i.reactions.total_count), 0) AS issue_reactions,
           coalesce(sum(c.reactions.total_count), 0)::BIGINT AS comment_reactions,
           issue_reactions + comment_reactions AS score
    FROM current_issues i LEFT JOIN (FROM current_comments WHERE NOT by_bot) c USING (repo, number)
    WHERE state = 'open' AND NOT i.by_bot GROUP BY repo, number, title
)
SELECT repo, row_number() OVER (PARTITION BY repo ORDER BY score DESC, number)::INT AS rank,
       * EXCLUDE (repo)
FROM scored
QUALIFY rank <= 10
