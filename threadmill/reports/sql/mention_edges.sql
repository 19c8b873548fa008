-- An @ that follows a letter or digit is blanked first, since the dialect cannot look behind.
-- uses: current_comments
WITH mentions AS (
    SELECT DISTINCT repo, login, comment_id, created_at,
           lower(unnest(regexp_extract_all(
               regexp_replace(body, '([A-Za-z0-9])@', '\1 ', 'g'), '@([A-Za-z0-9-]+)', 1)))
                   AS mentioned
    FROM current_comments WHERE login IS NOT NULL AND NOT by_bot
)
SELECT repo, login, mentioned, count(*) AS n_comments, min(created_at) AS first_at,
       mentioned IN (SELECT lower(login) FROM user_profiles) AS has_profile
FROM mentions GROUP BY repo, login, mentioned
