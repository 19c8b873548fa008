-- uses: landed_issues
WITH names AS (
    SELECT repo, file_name, count(*) AS n_fetches,
           TRY_CAST(regexp_extract(file_name, '_([0-9]+)\.json$', 1) AS BIGINT) AS number
    FROM issue_files GROUP BY repo, file_name
)
SELECT repo, file_name, number,
       CASE WHEN number IS NULL THEN 'bad_name' WHEN fetch_id IS NULL THEN 'no_good_payload'
            ELSE 'bot' END AS reason,
       n_fetches
FROM names LEFT JOIN landed_issues USING (repo, number)
WHERE fetch_id IS NULL
   OR issue_user_login IN ('dependabot[bot]', 'GPUtester', 'github-actions[bot]')
