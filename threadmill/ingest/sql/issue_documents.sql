-- Every good issue document.
-- uses: landed_files
SELECT repo, (doc ->> '$.number')::BIGINT AS number, fetch_id, fetched_at, file_name,
       TRY_CAST(doc ->> '$.id' AS BIGINT) AS issue_id,
       IF(json_type(doc, '$.title') = 'VARCHAR', doc ->> '$.title', NULL) AS title,
       IF(json_type(doc, '$.body') = 'VARCHAR', doc ->> '$.body', NULL) AS issue_text,
       IF(json_type(doc, '$.user.login') = 'VARCHAR', doc ->> '$.user.login', NULL)
           AS issue_user_login,
       IF(json_type(doc, '$.author_association') = 'VARCHAR', doc ->> '$.author_association', NULL)
           AS author_association,
       [IF(json_type(label, '$.name') = 'VARCHAR', label ->> '$.name', NULL)
           FOR label IN json_extract(doc, '$.labels[*]')] AS label_names,
       IF(json_type(doc, '$.state') = 'VARCHAR', doc ->> '$.state', NULL) AS state,
       TRY_CAST(doc ->> '$.locked' AS BOOLEAN) AS locked,
       IF(json_type(doc, '$.comments_url') = 'VARCHAR', doc ->> '$.comments_url', NULL)
           AS comments_url,
       TRY_CAST(doc ->> '$.comments' AS BIGINT) AS n_comments,
       TRY_CAST(doc ->> '$.created_at' AS TIMESTAMPTZ) AS issue_created_at,
       TRY_CAST(doc ->> '$.updated_at' AS TIMESTAMPTZ) AS issue_updated_at,
       TRY_CAST(doc ->> '$.reactions.total_count' AS BIGINT) AS issue_reactions_total_count,
       TRY_CAST(doc ->> '$.reactions."+1"' AS BIGINT) AS issue_reactions_plus_one,
       TRY_CAST(doc ->> '$.reactions."-1"' AS BIGINT) AS issue_reactions_minus_one,
       TRY_CAST(doc ->> '$.reactions.laugh' AS BIGINT) AS issue_reactions_laugh,
       TRY_CAST(doc ->> '$.reactions.hooray' AS BIGINT) AS issue_reactions_hooray,
       TRY_CAST(doc ->> '$.reactions.confused' AS BIGINT) AS issue_reactions_confused,
       TRY_CAST(doc ->> '$.reactions.heart' AS BIGINT) AS issue_reactions_heart,
       TRY_CAST(doc ->> '$.reactions.rocket' AS BIGINT) AS issue_reactions_rocket,
       TRY_CAST(doc ->> '$.reactions.eyes' AS BIGINT) AS issue_reactions_eyes
FROM landed_files WHERE kind = 'issue' AND is_good
