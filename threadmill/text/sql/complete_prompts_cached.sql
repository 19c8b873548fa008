-- The answers are those of the offline stand-in model.
SELECT 'Give me a one word summary of the following GitHub ' || split_part(repo, '/', -1)
           || ' issue title: ' || title AS prompt,
       count(*) AS n_rows,
       min(nullif(lower(regexp_extract(title, '[A-Za-z0-9]+')), '')) AS completion,
       completion IS NULL AS failed,
       NOT failed AND min(fetched_at) < TIMESTAMPTZ '2024-01-01 00:00:00+00' AS from_cache
FROM issues GROUP BY prompt
