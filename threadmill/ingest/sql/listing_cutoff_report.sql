-- uses: judged_pages
SELECT repo, crawl_id, stop_page,
       coalesce(max(CASE WHEN http_status <> 200 THEN 'failed' WHEN n_entries = 0 THEN 'end'
                         ELSE 'malformed' END) FILTER (page = stop_page), 'missing') AS stop_reason,
       coalesce(sum(n_entries) FILTER (is_listed), 0)::BIGINT AS n_listed,
       coalesce(sum(n_entries) FILTER (is_usable AND page > stop_page), 0)::BIGINT AS n_lost,
       stop_reason = 'end' AND n_lost = 0 AS is_complete
FROM judged_pages GROUP BY repo, crawl_id, stop_page
