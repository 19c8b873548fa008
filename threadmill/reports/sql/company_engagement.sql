-- uses: posts, current_profiles
SELECT repo, coalesce(company_key, '(none)') AS company, count(DISTINCT login) AS n_people,
       count(*) FILTER (is_issue) AS n_issues, count(*) FILTER (NOT is_issue) AS n_comments,
       coalesce(sum(reactions), 0)::BIGINT AS reactions
FROM posts LEFT JOIN current_profiles USING (login)
WHERE login IS NOT NULL AND NOT by_bot GROUP BY 1, 2
