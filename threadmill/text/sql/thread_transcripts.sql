-- uses: current_issues, current_comments
SELECT repo, number, count(comment_id) AS n_comments,
       concat_ws(E'\n\n', title, concat(coalesce(i.login, 'None'), ': ', i.body),
                 string_agg(concat(coalesce(c.login, 'None'), ': ', c.body), E'\n\n'
                            ORDER BY c.created_at, comment_id) FILTER (comment_id IS NOT NULL)
       ) AS transcript
FROM current_issues i LEFT JOIN (FROM current_comments WHERE NOT by_bot) c USING (repo, number)
WHERE NOT i.by_bot GROUP BY repo, number, title, i.login, i.body
