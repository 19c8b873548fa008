-- uses: landed_files
SELECT kind, repo, file_name, fetch_id, fetched_at, payload FROM landed_files WHERE is_good
QUALIFY row_number() OVER (
    PARTITION BY kind, repo, file_name ORDER BY fetched_at DESC, fetch_id DESC) = 1
