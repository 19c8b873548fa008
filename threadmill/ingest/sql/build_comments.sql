-- uses: newest_comment_documents
SELECT * EXCLUDE (fetch_id, fetched_at, file_name, place, element) FROM newest_comment_documents
