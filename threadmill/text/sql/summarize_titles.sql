-- The answers are those of the offline stand-in model.
-- uses: current_issues
SELECT repo, number,
       'Give me a one word summary of the following GitHub ' || split_part(repo, '/', -1)
           || ' issue title: ' || title AS prompt,
       lower(words[1]) AS title_subject,
       nullif(lower(array_to_string(words[:3], ' ')), '') AS title_summary,
       len(words) = 0 AS failed
FROM (SELECT *, regexp_extract_all(title, '[A-Za-z0-9]+') AS words FROM current_issues)
