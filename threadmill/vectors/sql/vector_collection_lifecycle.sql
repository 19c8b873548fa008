-- uses: request_scores
SELECT phase, request_id,
       row_number() OVER (
           PARTITION BY phase, request_id ORDER BY round(score, 6) DESC, entry_id)::INT AS rank,
       entry_id, score, text, subject
FROM (SELECT *, unnest(['all', IF(subject = 'history', 'filtered', 'after_delete')]) AS phase
      FROM request_scores)
QUALIFY rank <= 2
