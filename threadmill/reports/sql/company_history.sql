WITH fetches AS (
    SELECT DISTINCT login, fetched_at,
           nullif(lower(rtrim(ltrim(company, ' @'), ' ')), '') AS company
    FROM user_profiles
), marked AS (
    SELECT *, row_number() OVER in_order = 1
                  OR company IS DISTINCT FROM lag(company) OVER in_order AS is_new
    FROM fetches WINDOW in_order AS (PARTITION BY login ORDER BY fetched_at)
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY login ORDER BY fetched_at)::INT AS version
    FROM marked
)
SELECT login, version, company, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY login ORDER BY version) AS valid_to,
       count(*) AS n_fetches
FROM numbered GROUP BY login, version, company
