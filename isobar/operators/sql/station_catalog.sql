SELECT city, CAST(pos AS INTEGER) AS pos, station, network
FROM (
    SELECT city,
           unnest(rainfall_stations) AS station,
           unnest(range(len(rainfall_stations))) AS pos,
           CASE country WHEN 'England' THEN 'DEFRA' WHEN 'Wales' THEN 'NRW'
                        WHEN 'Scotland' THEN 'SEPA' END AS network
    FROM city_sites
) routed
WHERE network IS NOT NULL
