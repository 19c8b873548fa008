-- uses: issue_with_comments
SELECT repo, number, title,
       list(comment_user_name_company ORDER BY comment_created_at, comment_id) AS commenters,
       count(*) AS n_rows,
       coalesce(sum(comment_reactions_total_count), 0)::BIGINT AS comment_reactions,
       n_comments, COLUMNS('^issue_reactions_.*')
FROM issue_with_comments GROUP BY ALL
