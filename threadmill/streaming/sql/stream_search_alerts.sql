-- uses: request_scores
WITH scores AS MATERIALIZED (FROM request_scores)
SELECT request_id, entry_id, issue_id, repo, score FROM scores
WHERE round(score, 6) >= 0.5 AND (wanted_subject IS NULL OR wanted_subject = subject)
