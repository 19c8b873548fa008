-- The cosine of every usable request with every usable entry.
-- uses: checked_entries
SELECT request_id, r.subject AS wanted_subject, entry_id, issue_id, repo, text, e.subject,
       list_cosine_similarity(r.vector::DOUBLE[], e.vector::DOUBLE[]) AS score
FROM (FROM search_requests
      WHERE len(vector) = 768 AND len([x FOR x IN vector IF isfinite(x)]) = 768
        AND len([x FOR x IN vector IF x <> 0]) > 0) r,
     (FROM checked_entries WHERE status = 'stored' AND len([x FOR x IN vector IF x <> 0]) > 0) e
