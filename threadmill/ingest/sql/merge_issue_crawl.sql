-- uses: current_issues, landed_issues
WITH stored AS (
    SELECT repo, number, fetched_at,
           {title: title, issue_text: body, state: state, label_names: label_names,
            n_comments: comments, reactions_total: reactions.total_count,
            updated_at: updated_at} AS fields
    FROM current_issues
), crawl AS (
    SELECT repo, number, fetched_at,
           {title: title, issue_text: issue_text, state: state, label_names: label_names,
            n_comments: n_comments, reactions_total: issue_reactions_total_count,
            updated_at: issue_updated_at} AS fields
    FROM landed_issues
)
SELECT repo, number,
       unnest(CASE WHEN stored.fetched_at IS NULL OR crawl.fetched_at > stored.fetched_at
                   THEN crawl.fields ELSE stored.fields END),
       greatest(stored.fetched_at, crawl.fetched_at) AS fetched_at,
       CASE WHEN stored.fetched_at IS NULL THEN 'inserted'
            WHEN crawl.fetched_at > stored.fetched_at
                AND crawl.fields IS DISTINCT FROM stored.fields THEN 'updated'
            ELSE 'unchanged' END AS action
FROM stored FULL JOIN crawl USING (repo, number)
