-- uses: current_comments
SELECT repo, number, count(*) AS n_comments, count(DISTINCT login) AS n_commenters,
       coalesce(sum(reactions.total_count), 0)::BIGINT AS reactions,
       max(created_at) AS last_comment_at
FROM current_comments WHERE number IS NOT NULL AND NOT by_bot GROUP BY ALL
