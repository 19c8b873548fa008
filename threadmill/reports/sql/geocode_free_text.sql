-- uses: current_profiles, places
WITH candidates AS (
    SELECT location, lower(trim(unnest(names), ' ')) AS name, generate_subscripts(names, 1) AS turn
    FROM (SELECT DISTINCT location, [location] || regexp_split_to_array(location, '[,/]') AS names
          FROM current_profiles)
), shortened AS (
    -- The dialect's edit distance counts bytes, so one edit is spelled out in characters.
    SELECT name, i, name[:i - 1] || name[i + 1:] AS rest
    FROM (SELECT name, unnest(range(1, length(name) + 1)) AS i
          FROM (SELECT name FROM candidates UNION SELECT place_key FROM places))
), near AS (
    SELECT a.name, b.name AS place_key FROM shortened a JOIN shortened b USING (i, rest)
    UNION SELECT name, rest FROM shortened
    UNION SELECT rest, name FROM shortened
), chosen AS (
    SELECT location, IF(name = place_key, 'equal', 'near') AS match_kind,
           place_id, country, lat, lon
    FROM candidates JOIN near USING (name) JOIN places USING (place_key)
    WHERE name = place_key OR length(name) >= 5
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY turn, match_kind, place_id) = 1
)
SELECT login, location, coalesce(match_kind, 'none') AS match_kind, place_id, country, lat, lon
FROM current_profiles LEFT JOIN chosen USING (location)
