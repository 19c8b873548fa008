-- uses: current_issues, current_comments, current_profiles, places
WITH users AS (
    FROM current_profiles LEFT JOIN places ON place_key = lower(trim(location, ' '))
)
SELECT number, i.title, i.body AS issue_text, i.label_names,
       i.login AS issue_user_login, i.author_association,
       iu.name AS issue_user_name,
       iu.company AS issue_user_company,
       iu.name_company AS issue_user_name_company,
       iu.email AS issue_user_email,
       iu.followers AS issue_user_followers,
       iu.location AS issue_user_location,
       iu.lat AS issue_user_location_lat,
       iu.lon AS issue_user_location_lon,
       i.created_at AS issue_created_at, i.updated_at AS issue_updated_at,
       i.reactions.total_count AS issue_reactions_total_count,
       i.reactions.plus_one AS issue_reactions_plus_one,
       i.reactions.minus_one AS issue_reactions_minus_one,
       i.reactions.laugh AS issue_reactions_laugh,
       i.reactions.hooray AS issue_reactions_hooray,
       i.reactions.confused AS issue_reactions_confused,
       i.reactions.heart AS issue_reactions_heart,
       i.reactions.rocket AS issue_reactions_rocket,
       i.reactions.eyes AS issue_reactions_eyes,
       i.comments AS n_comments, c.body AS comment_text, c.login AS comment_user_login,
       cu.name AS comment_user_name,
       cu.company AS comment_user_company,
       cu.name_company AS comment_user_name_company,
       cu.email AS comment_user_email,
       cu.followers AS comment_user_followers,
       cu.location AS comment_user_location,
       cu.lat AS comment_user_location_lat,
       cu.lon AS comment_user_location_lon,
       c.created_at AS comment_created_at, c.updated_at AS comment_updated_at,
       c.reactions.total_count AS comment_reactions_total_count,
       c.reactions.plus_one AS comment_reactions_plus_one,
       c.reactions.minus_one AS comment_reactions_minus_one,
       c.reactions.laugh AS comment_reactions_laugh,
       c.reactions.hooray AS comment_reactions_hooray,
       c.reactions.confused AS comment_reactions_confused,
       c.reactions.heart AS comment_reactions_heart,
       c.reactions.rocket AS comment_reactions_rocket,
       c.reactions.eyes AS comment_reactions_eyes,
       repo, c.comment_id
FROM (FROM current_issues WHERE NOT by_bot) i
LEFT JOIN (FROM current_comments WHERE NOT by_bot) c USING (repo, number)
LEFT JOIN users iu ON iu.login = i.login
LEFT JOIN users cu ON cu.login = c.login
