-- A # that follows a letter or digit is blanked first, since the dialect cannot look behind.
-- uses: current_issues, current_comments
WITH texts AS (
    SELECT repo, number, NULL AS comment_id, body FROM current_issues
    UNION ALL
    SELECT repo, number, comment_id, body
    FROM current_comments SEMI JOIN current_issues USING (repo, number)
), links AS (
    SELECT DISTINCT repo, number, comment_id, TRY_CAST(word AS BIGINT) AS target
    FROM (SELECT *, unnest(regexp_extract_all(
              regexp_replace(body, '([A-Za-z0-9])#', '\1 ', 'g'), '#([A-Za-z0-9]+)', 1)) AS word
          FROM texts)
    WHERE regexp_full_match(word, '[0-9]{1,18}')
)
SELECT l.repo, l.number, target, count(*) AS n_texts, i.number IS NOT NULL AS is_known
FROM links l LEFT JOIN current_issues i ON i.repo = l.repo AND i.number = target
WHERE target <> l.number GROUP BY ALL
