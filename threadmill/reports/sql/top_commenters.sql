-- uses: current_comments, current_profiles
WITH counts AS (
    SELECT repo, login, count(*) AS n_comments,
           coalesce(sum(reactions.total_count), 0)::BIGINT AS reactions
    FROM current_comments WHERE login IS NOT NULL AND NOT by_bot GROUP BY ALL
)
SELECT repo,
       row_number() OVER (PARTITION BY repo ORDER BY n_comments DESC, reactions DESC, login)::INT
           AS rank,
       login, name_company, n_comments, reactions,
       n_comments / sum(n_comments) OVER (PARTITION BY repo) AS share
FROM counts LEFT JOIN current_profiles USING (login)
QUALIFY rank <= 10
