-- uses: judged_pages
SELECT repo, crawl_id, page, (place - 1)::INT AS pos,
       CASE WHEN json_type(element, '$.number') IN ('BIGINT', 'UBIGINT')
           THEN (element ->> '$.number')::BIGINT END AS number,
       IF(json_type(element, '$.state') = 'VARCHAR', element ->> '$.state', NULL) AS state,
       IF(json_type(element, '$.title') = 'VARCHAR', element ->> '$.title', NULL) AS title,
       IF(json_type(element, '$.user.login') = 'VARCHAR', element ->> '$.user.login', NULL)
           AS login,
       coalesce(json_exists(element, '$.pull_request'), false) AS is_pull_request
FROM (
    SELECT repo, crawl_id, page,
           unnest(doc -> '$[*]') AS element, generate_subscripts(doc -> '$[*]', 1) AS place
    FROM judged_pages WHERE is_listed
)
