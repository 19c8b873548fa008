-- Each entry with whether a collection of dimension 768 can store it.
SELECT *, CASE WHEN vector IS NULL THEN 'null_vector' WHEN len(vector) <> 768 THEN 'wrong_dimension'
               WHEN len([x FOR x IN vector IF isfinite(x)]) < 768 THEN 'not_finite'
               ELSE 'stored' END AS status
FROM issue_vectors
