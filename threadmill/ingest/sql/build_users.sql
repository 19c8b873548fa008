-- uses: profile_documents
SELECT * EXCLUDE (repo, file_name, fetch_id, fetched_at) FROM profile_documents
QUALIFY row_number() OVER (PARTITION BY login ORDER BY fetched_at DESC, fetch_id DESC) = 1
