-- uses: scan_issue_pages, landed_files
WITH latest AS (
    SELECT repo, arg_max(crawl_id, (fetched_at, crawl_id)) AS crawl_id
    FROM listing_pages GROUP BY repo
), listed AS (
    SELECT DISTINCT repo, number, printf('issue_detail_%05d.json', number) AS file_name
    FROM scan_issue_pages JOIN latest USING (repo, crawl_id)
    WHERE number IS NOT NULL AND state = 'open' AND NOT is_pull_request
      AND coalesce(login NOT IN ('dependabot[bot]', 'GPUtester', 'github-actions[bot]'), true)
)
SELECT repo, number, file_name,
       'https://api.tracker.example.com/repos/' || repo || '/issues/' || number AS url,
       CASE bool_or(is_good) WHEN true THEN 'ok' WHEN false THEN 'error' ELSE 'missing' END
           AS status,
       arg_max(fetch_id, (fetched_at, fetch_id)) FILTER (is_good) AS fetch_id
FROM listed LEFT JOIN (FROM landed_files WHERE kind = 'issue') USING (repo, file_name)
GROUP BY repo, number, file_name
