-- uses: current_comments, current_profiles
SELECT comment_id, c.login, earlier.fetched_at AS profile_fetched_at,
       earlier.company AS company_then, latest.company AS company_now,
       earlier.login IS NOT NULL AND earlier.company IS DISTINCT FROM latest.company AS has_changed
FROM current_comments c
ASOF LEFT JOIN user_profiles earlier ON earlier.login = c.login
    AND earlier.fetched_at <= c.created_at
LEFT JOIN current_profiles latest ON latest.login = c.login
WHERE c.login IS NOT NULL AND NOT by_bot
