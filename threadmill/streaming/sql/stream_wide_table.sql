-- uses: issue_with_comments
SELECT * FROM issue_with_comments
