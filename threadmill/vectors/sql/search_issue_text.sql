-- The vectors and subjects are those of the offline stand-in models.
-- uses: issue_with_comments, text_scores
WITH indexed AS (
    SELECT DISTINCT repo, number, issue_text AS text,
           nullif(lower(regexp_extract(title, '[A-Za-z0-9]+')), '') AS subject
    FROM issue_with_comments
)
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id ORDER BY round(score, 6) DESC, repo, number)::INT AS rank,
       repo, number, score, text, subject
FROM text_scores JOIN indexed USING (text)
WHERE dimension = 768
QUALIFY rank <= 2
