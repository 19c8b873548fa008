-- uses: checked_entries, request_scores, text_scores
WITH hits AS (
    SELECT *, row_number() OVER (
               PARTITION BY is_new, request_id ORDER BY round(score, 6) DESC, entry_id)::INT AS rank
    FROM (SELECT false AS is_new, request_id, entry_id, issue_id, score FROM request_scores
          UNION ALL
          SELECT true, request_id, entry_id, issue_id, score
          FROM text_scores JOIN checked_entries USING (text)
          WHERE dimension = 384 AND status = 'stored')
    WHERE round(score, 6) > 0
    QUALIFY rank <= 10
)
SELECT request_id, entry_id, issue_id,
       max(rank) FILTER (NOT is_new) AS rank_before, max(score) FILTER (NOT is_new) AS score_before,
       max(rank) FILTER (is_new) AS rank_after, max(score) FILTER (is_new) AS score_after
FROM hits GROUP BY ALL
