-- uses: current_issues, current_comments
WITH RECURSIVE parents AS (
    SELECT m.repo, m.number, arg_max(parent, (created_at, comment_id)) AS parent
    FROM (SELECT *,
                 TRY_CAST(regexp_extract(body, '(?i)^duplicate of #([0-9]+)', 1) AS BIGINT)
                     AS parent
          FROM current_comments SEMI JOIN current_issues USING (repo, number)) m
    SEMI JOIN current_issues i ON i.repo = m.repo AND i.number = parent
    WHERE parent <> m.number GROUP BY ALL
), descents AS (
    SELECT repo, number, number AS root, 0 AS depth
    FROM current_issues ANTI JOIN parents USING (repo, number)
    UNION ALL
    SELECT p.repo, p.number, root, depth + 1
    FROM descents d JOIN parents p ON p.repo = d.repo AND p.parent = d.number
)
SELECT repo, number, parent, root, depth, root IS NULL AS in_cycle
FROM parents LEFT JOIN descents USING (repo, number)
