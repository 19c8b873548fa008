-- uses: comment_fetches
SELECT repo, number, comment_id,
       floor(min(epoch_us(c.created_at) - epoch_us(i.created_at)) / 1e6)::BIGINT AS delay_seconds
FROM issues i JOIN comment_fetches c USING (repo, number)
WHERE c.created_at BETWEEN i.created_at AND i.created_at + INTERVAL 24 HOUR GROUP BY ALL
