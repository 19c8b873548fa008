-- uses: current_issues, text_scores
WITH hits AS (
    SELECT request_id, label_names, row_number() OVER (
               PARTITION BY request_id ORDER BY round(score, 6) DESC, repo, number) AS rank
    FROM text_scores JOIN current_issues ON body = text
    WHERE dimension = 768
    QUALIFY rank <= 10
), judged AS (
    SELECT request_id, subject,
           (SELECT count(body) FROM current_issues
            WHERE list_contains(label_names, 'area/' || subject)) AS n_relevant,
           rank, IF(list_contains(hits.label_names, 'area/' || subject), rank, NULL) AS good_rank
    FROM search_requests LEFT JOIN hits USING (request_id) WHERE subject IS NOT NULL
)
SELECT request_id, subject, n_relevant, count(rank)::INT AS n_hits,
       count(good_rank) / 10 AS precision_at_10, coalesce(1 / min(good_rank), 0) AS reciprocal_rank,
       coalesce(sum(1 / log2(good_rank + 1)), 0)
           / list_sum([1 / log2(place + 2) FOR place IN range(least(10, n_relevant))]) AS ndcg
FROM judged GROUP BY request_id, subject, n_relevant
