-- uses: current_issues, current_comments
SELECT repo, number, comments AS n_declared, count(comment_id) AS n_stored,
       n_declared - n_stored AS n_missing
FROM current_issues LEFT JOIN current_comments USING (repo, number)
GROUP BY repo, number, comments HAVING n_stored < comments
