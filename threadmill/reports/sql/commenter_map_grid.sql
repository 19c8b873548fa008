-- uses: issue_with_comments
WITH located AS (
    SELECT repo, number, comment_user_login AS login,
           comment_user_location_lat AS lat, comment_user_location_lon AS lon,
           row_number() OVER (PARTITION BY repo, login) = 1 AS is_first
    FROM issue_with_comments WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT repo, (floor(lat / 5) * 5)::INT AS cell_lat, (floor(lon / 5) * 5)::INT AS cell_lon,
       count(*) AS n_comments, count(DISTINCT number) AS n_issues,
       count(DISTINCT login) AS n_people,
       avg(lat) FILTER (is_first) AS mean_lat, avg(lon) FILTER (is_first) AS mean_lon
FROM located GROUP BY ALL
