SELECT entry_id, issue_id, text, subject, len(vector)::INT AS dimension
FROM issue_vectors WHERE subject IS DISTINCT FROM 'history'
