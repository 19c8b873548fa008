-- uses: issue_with_comments, current_profiles
SELECT repo, number, count(*) AS n_people, coalesce(sum(followers), 0)::BIGINT AS followers,
       list_sort(list_distinct(list(company_key))) AS companies,
       count(DISTINCT company_key)::INT AS n_companies
FROM (SELECT DISTINCT repo, number, unnest([issue_user_login, comment_user_login]) AS login
      FROM issue_with_comments)
JOIN current_profiles USING (login) GROUP BY ALL
