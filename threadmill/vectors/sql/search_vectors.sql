-- uses: request_scores
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, entry_id)::INT
           AS rank,
       entry_id, issue_id, score, text, subject
FROM request_scores
QUALIFY rank <= 2
