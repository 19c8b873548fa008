-- uses: comment_documents
FROM comment_documents
QUALIFY row_number() OVER (
    PARTITION BY comment_id ORDER BY fetched_at DESC, fetch_id DESC, place DESC) = 1
