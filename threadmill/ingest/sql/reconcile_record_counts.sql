-- uses: current_issues
WITH counts AS (
    SELECT repo, count(DISTINCT file_name) AS n_issue_files FROM issue_files GROUP BY repo
    UNION ALL BY NAME
    SELECT repo, count(DISTINCT file_name) AS n_comment_files FROM comment_files GROUP BY repo
    UNION ALL BY NAME
    SELECT repo, count(*) AS n_issue_rows, count(DISTINCT number) AS n_issues
    FROM issues GROUP BY repo
    UNION ALL BY NAME
    SELECT repo, count(*) AS n_comment_rows, count(DISTINCT comment_id) AS n_comments
    FROM issue_comments GROUP BY repo
    UNION ALL BY NAME
    SELECT repo, sum(comments) AS n_declared FROM current_issues GROUP BY repo
    UNION ALL BY NAME
    SELECT repo, count(*) AS n_vectors FROM issue_vectors GROUP BY repo
)
SELECT repo, coalesce(sum(COLUMNS('^n_.*')), 0)::BIGINT FROM counts GROUP BY repo
