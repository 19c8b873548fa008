-- uses: landed_files
SELECT kind, time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, count(*) AS n_fetches,
       count(*) FILTER (NOT is_good) AS n_bad, count(*) FILTER (is_error_body) AS n_error_bodies,
       n_bad / n_fetches AS bad_share
FROM landed_files GROUP BY kind, window_start
