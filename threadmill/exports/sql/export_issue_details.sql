-- uses: landed_files, landed_issues, build_issues
WITH RECURSIVE records AS (
    SELECT landed_issues.repo, number, doc,
           IF(json_type(doc, '$.html_url') = 'VARCHAR', doc ->> '$.html_url', NULL) AS html_url,
           TRY_CAST(doc ->> '$.user.id' AS BIGINT) AS user_id,
           IF(json_type(doc, '$.milestone.title') = 'VARCHAR', doc ->> '$.milestone.title', NULL)
               AS milestone_title
    FROM landed_issues JOIN landed_files USING (fetch_id) WHERE kind = 'issue'
), members AS (
    SELECT repo, number, NULL::VARCHAR AS path, doc FROM records
    UNION ALL
    SELECT repo, number, concat_ws('.', path, key), json_extract(doc, '/' || key)
    FROM (SELECT *, unnest(json_keys(doc)) AS key FROM members)
), untyped AS (
    SELECT repo, number, list(path) AS paths FROM members
    WHERE json_type(doc) NOT IN ('OBJECT', 'NULL') AND path NOT IN (
        'id', 'number', 'body', 'user.login', 'user.id', 'created_at',
        'updated_at', 'html_url', 'author_association', 'reactions.total_count', 'reactions.+1',
        'reactions.-1', 'reactions.laugh', 'reactions.hooray', 'reactions.confused',
        'reactions.heart', 'reactions.rocket', 'reactions.eyes', 'title', 'state', 'locked',
        'comments', 'comments_url', 'milestone.title')
    GROUP BY ALL
)
SELECT build_issues.*, row_number() OVER (PARTITION BY repo ORDER BY number) - 1 AS row_index,
       html_url, user_id, milestone_title,
       list_sort(list_distinct(list_concat(paths, ['number', 'label_names',
           IF(issue_id IS NULL, NULL, 'id'),
           IF(title IS NULL, NULL, 'title'),
           IF(state IS NULL, NULL, 'state'),
           IF(locked IS NULL, NULL, 'locked'),
           IF(comments_url IS NULL, NULL, 'comments_url'),
           IF(n_comments IS NULL, NULL, 'n_comments'),
           IF(milestone_title IS NULL, NULL, 'milestone.title'),
           IF(title_subject IS NULL, NULL, 'LLM_title_subject'),
           IF(issue_text IS NULL, NULL, 'issue_text'),
           IF(issue_user_login IS NULL, NULL, 'issue_user.login'),
           IF(issue_created_at IS NULL, NULL, 'issue_created_at'),
           IF(issue_updated_at IS NULL, NULL, 'issue_updated_at'),
           IF(html_url IS NULL, NULL, 'html_url'),
           IF(user_id IS NULL, NULL, 'user.id'),
           IF(author_association IS NULL, NULL, 'author_association'),
           IF(issue_reactions_total_count IS NULL, NULL, 'issue_reactions.total_count'),
           IF(issue_reactions_plus_one IS NULL, NULL, 'issue_reactions.+1'),
           IF(issue_reactions_minus_one IS NULL, NULL, 'issue_reactions.-1'),
           IF(issue_reactions_laugh IS NULL, NULL, 'issue_reactions.laugh'),
           IF(issue_reactions_hooray IS NULL, NULL, 'issue_reactions.hooray'),
           IF(issue_reactions_confused IS NULL, NULL, 'issue_reactions.confused'),
           IF(issue_reactions_heart IS NULL, NULL, 'issue_reactions.heart'),
           IF(issue_reactions_rocket IS NULL, NULL, 'issue_reactions.rocket'),
           IF(issue_reactions_eyes IS NULL, NULL, 'issue_reactions.eyes')]))) AS filled_headers
FROM build_issues JOIN records USING (repo, number) LEFT JOIN untyped USING (repo, number)
