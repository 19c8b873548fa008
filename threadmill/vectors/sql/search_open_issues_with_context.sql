-- uses: request_scores, current_issues, current_profiles
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id ORDER BY round(score, 6) DESC, repo, number)::INT AS rank,
       repo, number, score, title, label_names, comments AS n_comments, company
FROM (SELECT request_id, issue_id, max(score) AS score FROM request_scores GROUP BY ALL)
JOIN current_issues USING (issue_id)
LEFT JOIN current_profiles USING (login)
WHERE state = 'open'
QUALIFY rank <= 10
