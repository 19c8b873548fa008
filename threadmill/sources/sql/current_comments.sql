-- The last fetch of each comment.
-- uses: comment_fetches
SELECT * FROM comment_fetches
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1
