SELECT city,
       CASE WHEN regexp_matches(trim(latitude, E' \t\r\n'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(trim(latitude, E' \t\r\n') AS DOUBLE) END AS latitude,
       CASE WHEN regexp_matches(trim(longitude, E' \t\r\n'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(trim(longitude, E' \t\r\n') AS DOUBLE) END AS longitude,
       locationkey, country, geohash,
       CAST(len(rainfall_stations) AS INTEGER) AS station_count
FROM city_sites
