-- uses: current_issues
WITH visible AS (
    SELECT repo, number, body,
           regexp_replace(replace(body, E'\r\n', E'\n'), '<!--.*?-->', '', 'gs') AS text
    FROM current_issues
), kept AS (
    SELECT *, [line FOR line IN string_split(text, E'\n')
               IF NOT regexp_matches(trim(line, ' '), '^(#{1,6} |\*\*[^*]+\*\*:?$)')] AS lines
    FROM visible
)
SELECT repo, number,
       CASE WHEN body IS NOT NULL
           THEN trim(coalesce(array_to_string(lines, E'\n'), ''), E' \t\n') END AS clean_text,
       (length(body) - length(clean_text))::INT AS n_removed
FROM kept
