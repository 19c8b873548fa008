-- One place per name: the one with the lowest id.
SELECT lower(trim(place, ' ')) AS place_key, place_id, country, lat, lon
FROM gazetteer
QUALIFY row_number() OVER (PARTITION BY place_key ORDER BY place_id) = 1
