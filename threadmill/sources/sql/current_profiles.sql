-- The last fetch of each profile, with its display label and its company as reports group it.
SELECT *, coalesce(name, 'None') || ' (' || coalesce(company, 'None') || ')' AS name_company,
       nullif(lower(rtrim(ltrim(company, ' @'), ' ')), '') AS company_key
FROM user_profiles
QUALIFY row_number() OVER (PARTITION BY login ORDER BY fetched_at DESC) = 1
