-- uses: issue_cross_references
WITH RECURSIVE links AS (
    SELECT repo, number, target FROM issue_cross_references WHERE is_known
    UNION SELECT repo, target, number FROM issue_cross_references WHERE is_known
), reached AS (
    SELECT DISTINCT repo, number, number AS origin FROM issues
    UNION
    SELECT repo, target, origin FROM reached JOIN links USING (repo, number) WHERE origin < target
)
SELECT repo, number, min(origin) AS group_number,
       count(*) OVER (PARTITION BY repo, min(origin)) AS group_size
FROM reached GROUP BY repo, number
