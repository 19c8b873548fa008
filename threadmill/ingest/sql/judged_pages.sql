-- The newest response for each listing page, and where its crawl stops.
WITH newest AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc,
           CASE WHEN json_type(doc) = 'ARRAY' THEN json_array_length(doc) END AS n_entries,
           coalesce(http_status = 200 AND n_entries > 0, false) AS is_usable
    FROM listing_pages
    QUALIFY row_number() OVER (
        PARTITION BY repo, crawl_id, page ORDER BY fetched_at DESC, fetch_id DESC) = 1
), counted AS (
    SELECT *, is_usable AND page >= 1 AND page = count(*) FILTER (is_usable AND page >= 1) OVER (
        PARTITION BY repo, crawl_id ORDER BY page) AS is_listed
    FROM newest
)
SELECT *, (1 + count(*) FILTER (is_listed) OVER (PARTITION BY repo, crawl_id))::INT AS stop_page
FROM counted
