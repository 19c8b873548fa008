-- uses: newest_comment_documents, build_comments
WITH RECURSIVE records AS (
    SELECT comment_id, element AS doc,
           IF(json_type(doc, '$.html_url') = 'VARCHAR', doc ->> '$.html_url', NULL) AS html_url,
           IF(json_type(doc, '$.author_association') = 'VARCHAR',
              doc ->> '$.author_association', NULL) AS author_association,
           TRY_CAST(doc ->> '$.user.id' AS BIGINT) AS user_id
    FROM newest_comment_documents
), members AS (
    SELECT comment_id, NULL::VARCHAR AS path, doc FROM records
    UNION ALL
    SELECT comment_id, concat_ws('.', path, key), json_extract(doc, '/' || key)
    FROM (SELECT *, unnest(json_keys(doc)) AS key FROM members)
), untyped AS (
    SELECT comment_id, list(path) AS paths FROM members
    WHERE json_type(doc) NOT IN ('OBJECT', 'NULL') AND path NOT IN (
        'id', 'number', 'body', 'user.login', 'user.id', 'created_at',
        'updated_at', 'html_url', 'author_association', 'reactions.total_count', 'reactions.+1',
        'reactions.-1', 'reactions.laugh', 'reactions.hooray', 'reactions.confused',
        'reactions.heart', 'reactions.rocket', 'reactions.eyes')
    GROUP BY ALL
)
SELECT build_comments.*,
       row_number() OVER (
           PARTITION BY repo ORDER BY number, comment_created_at NULLS LAST, comment_id
       ) - 1 AS row_index,
       html_url, author_association, user_id,
       list_sort(list_distinct(list_concat(paths, ['id', 'number',
           IF(comment_text IS NULL, NULL, 'comment_text'),
           IF(comment_user_login IS NULL, NULL, 'comment_user.login'),
           IF(comment_created_at IS NULL, NULL, 'comment_created_at'),
           IF(comment_updated_at IS NULL, NULL, 'comment_updated_at'),
           IF(html_url IS NULL, NULL, 'html_url'),
           IF(user_id IS NULL, NULL, 'user.id'),
           IF(author_association IS NULL, NULL, 'author_association'),
           IF(comment_reactions_total_count IS NULL, NULL, 'comment_reactions.total_count'),
           IF(comment_reactions_plus_one IS NULL, NULL, 'comment_reactions.+1'),
           IF(comment_reactions_minus_one IS NULL, NULL, 'comment_reactions.-1'),
           IF(comment_reactions_laugh IS NULL, NULL, 'comment_reactions.laugh'),
           IF(comment_reactions_hooray IS NULL, NULL, 'comment_reactions.hooray'),
           IF(comment_reactions_confused IS NULL, NULL, 'comment_reactions.confused'),
           IF(comment_reactions_heart IS NULL, NULL, 'comment_reactions.heart'),
           IF(comment_reactions_rocket IS NULL, NULL, 'comment_reactions.rocket'),
           IF(comment_reactions_eyes IS NULL, NULL, 'comment_reactions.eyes')]))) AS filled_headers
FROM build_comments JOIN records USING (comment_id) LEFT JOIN untyped USING (comment_id)
