-- uses: current_comments, landed_comments
WITH threads AS (
    SELECT repo, file_name, fetch_id, fetched_at
    FROM landed_files WHERE kind = 'comment' AND is_good
    QUALIFY row_number() OVER (
        PARTITION BY repo, file_name ORDER BY fetched_at DESC, fetch_id DESC) = 1
), crawl AS (
    SELECT comment_id, fetched_at,
           {repo: repo, number: number, comment_text: element ->> '$.body',
            updated_at: TRY_CAST(element ->> '$.updated_at' AS TIMESTAMPTZ),
            reactions_total: TRY_CAST(element ->> '$.reactions.total_count' AS BIGINT)} AS fields
    FROM landed_comments SEMI JOIN threads USING (fetch_id) WHERE comment_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY comment_id ORDER BY fetched_at DESC, fetch_id DESC, place DESC) = 1
), stored AS (
    SELECT comment_id, c.fetched_at, t.fetched_at > c.fetched_at AS was_visited,
           {repo: c.repo, number: number, comment_text: body, updated_at: updated_at,
            reactions_total: reactions.total_count} AS fields
    FROM current_comments c LEFT JOIN threads t
        ON t.repo = c.repo AND file_name = printf('issue_comment_%05d.json', number)
)
SELECT comment_id,
       unnest(CASE WHEN stored.fetched_at IS NULL OR crawl.fetched_at > stored.fetched_at
                   THEN crawl.fields ELSE stored.fields END),
       CASE WHEN stored.fetched_at IS NULL THEN 'inserted'
            WHEN crawl.fetched_at > stored.fetched_at
                AND crawl.fields IS DISTINCT FROM stored.fields THEN 'updated'
            WHEN crawl.fetched_at IS NULL AND was_visited THEN 'vanished'
            ELSE 'unchanged' END AS action
FROM stored FULL JOIN crawl USING (comment_id)
