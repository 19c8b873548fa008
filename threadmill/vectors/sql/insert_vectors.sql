-- uses: checked_entries
SELECT entry_id, issue_id, subject, status, len(vector)::INT AS dimension,
       CASE WHEN status = 'stored' THEN vector END AS vector
FROM checked_entries
