WITH feeds AS (
    SELECT city, unnest(['AccuWeather', 'OpenMeteo-ECMWF', 'OpenMeteo-GFSHRRR', 'MetOffice',
                         'observation']) AS feed
    FROM city_sites
), last AS (
    SELECT city, model AS feed, max(ForecastTaken) AS last_at FROM hourly_forecast
    GROUP BY city, model
    UNION ALL
    SELECT city, 'observation', max("Date" + TRY_CAST("Time" AS TIME)) FROM observations
    WHERE "Date" IS NOT NULL AND "Time" IS NOT NULL GROUP BY city
)
SELECT f.city, f.feed, l.last_at,
       CAST(floor((epoch_us(TIMESTAMP '2025-10-27 01:01:00') - epoch_us(l.last_at)) / 3600000000.0)
            AS BIGINT) AS hours_behind
FROM feeds f LEFT JOIN last l ON f.city = l.city AND f.feed = l.feed
