WITH measured AS (
    SELECT *, len([x FOR x IN vector IF isfinite(x)]) = len(vector) AS is_finite,
           coalesce(length(text), 0) AS n_chars
    FROM issue_vectors
)
SELECT repo, coalesce(len(vector), -1)::INT AS dimension,
       count(*) AS n_entries, count(DISTINCT issue_id) AS n_issues,
       count(*) FILTER (NOT is_finite) AS n_not_finite,
       count(*) FILTER (len(vector) > 0 AND len([x FOR x IN vector IF x = 0]) = len(vector))
           AS n_zero,
       avg(sqrt(coalesce(list_sum([x::DOUBLE * x FOR x IN vector]), 0))) FILTER (is_finite)
           AS mean_norm,
       count(*) FILTER (text IS NULL) AS n_null_text,
       sum(n_chars)::BIGINT AS total_chars, max(n_chars)::INT AS max_chars
FROM measured GROUP BY ALL
