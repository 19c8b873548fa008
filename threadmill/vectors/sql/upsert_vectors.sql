-- uses: checked_entries
SELECT issue_id, entry_id, inserted_at, vector, text, subject
FROM checked_entries WHERE status = 'stored'
QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY inserted_at DESC, entry_id DESC) = 1
