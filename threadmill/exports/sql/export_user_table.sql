-- uses: current_profiles, places
SELECT login, name, email, company, name_company, location,
       lat AS location_lat, lon AS location_lon, followers
FROM current_profiles LEFT JOIN places ON place_key = lower(trim(location, ' '))
