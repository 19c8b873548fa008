-- Only an author with a profile has a display label.
-- uses: issue_with_comments_outer
SELECT * FROM issue_with_comments_outer
WHERE issue_user_name_company IS NOT NULL AND comment_user_name_company IS NOT NULL
