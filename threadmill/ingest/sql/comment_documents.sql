-- Every usable element of every good thread.
-- uses: landed_comments
SELECT comment_id, repo, number, fetch_id, fetched_at, file_name, place, element,
       IF(json_type(element, '$.body') = 'VARCHAR', element ->> '$.body', NULL) AS comment_text,
       IF(json_type(element, '$.user.login') = 'VARCHAR', element ->> '$.user.login', NULL)
           AS comment_user_login,
       TRY_CAST(element ->> '$.created_at' AS TIMESTAMPTZ) AS comment_created_at,
       TRY_CAST(element ->> '$.updated_at' AS TIMESTAMPTZ) AS comment_updated_at,
       TRY_CAST(element ->> '$.reactions.total_count' AS BIGINT) AS comment_reactions_total_count,
       TRY_CAST(element ->> '$.reactions."+1"' AS BIGINT) AS comment_reactions_plus_one,
       TRY_CAST(element ->> '$.reactions."-1"' AS BIGINT) AS comment_reactions_minus_one,
       TRY_CAST(element ->> '$.reactions.laugh' AS BIGINT) AS comment_reactions_laugh,
       TRY_CAST(element ->> '$.reactions.hooray' AS BIGINT) AS comment_reactions_hooray,
       TRY_CAST(element ->> '$.reactions.confused' AS BIGINT) AS comment_reactions_confused,
       TRY_CAST(element ->> '$.reactions.heart' AS BIGINT) AS comment_reactions_heart,
       TRY_CAST(element ->> '$.reactions.rocket' AS BIGINT) AS comment_reactions_rocket,
       TRY_CAST(element ->> '$.reactions.eyes' AS BIGINT) AS comment_reactions_eyes
FROM landed_comments WHERE comment_id IS NOT NULL AND number IS NOT NULL
