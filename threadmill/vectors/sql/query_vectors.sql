SELECT entry_id, issue_id, text, subject FROM issue_vectors WHERE subject = 'history'
