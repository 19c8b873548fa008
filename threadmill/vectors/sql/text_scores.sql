-- The cosine of each saved search's text with each stored text, by the offline stand-in encoder
-- in two dimensions. Pairs that share no position have no row.
WITH counts AS (
    SELECT dimension, text, ('0x' || md5(lower(word))[:8])::BIGINT % dimension AS position,
           count(*) AS n
    FROM (SELECT text, unnest(regexp_extract_all(text, '[A-Za-z0-9]+')) AS word
          FROM (SELECT text FROM issue_vectors UNION SELECT body FROM issues
                UNION SELECT query_text FROM search_requests)),
         (VALUES (384), (768)) AS sizes(dimension)
    GROUP BY ALL
), stored AS (
    SELECT *, (n / sqrt(sum(n * n) OVER (PARTITION BY dimension, text)))::FLOAT::DOUBLE AS x
    FROM counts
), weights AS (
    SELECT *, x / sqrt(sum(x * x) OVER (PARTITION BY dimension, text)) AS weight FROM stored
)
SELECT dimension, request_id, d.text, sum(q.weight * d.weight) AS score
FROM search_requests JOIN weights q ON q.text = query_text
JOIN weights d USING (dimension, position)
GROUP BY ALL
