-- The newest good document of each issue.
-- uses: issue_documents
SELECT * EXCLUDE (file_name) FROM issue_documents
QUALIFY row_number() OVER (PARTITION BY repo, number ORDER BY fetched_at DESC, fetch_id DESC) = 1
