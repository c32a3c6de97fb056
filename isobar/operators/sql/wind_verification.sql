WITH timed AS (
    SELECT *, "Date" + TRY_CAST("Time" AS TIME) AS stored FROM hourly_forecast
), clocks AS (
    SELECT * EXCLUDE (ForecastTaken),
           CASE WHEN ForecastTaken AT TIME ZONE 'Europe/London' AT TIME ZONE 'Europe/London' = ForecastTaken
                 AND (ForecastTaken AT TIME ZONE 'Europe/London' - INTERVAL 1 HOUR) AT TIME ZONE 'Europe/London' <> ForecastTaken
                 AND (ForecastTaken AT TIME ZONE 'Europe/London' + INTERVAL 1 HOUR) AT TIME ZONE 'Europe/London' <> ForecastTaken
                THEN ForecastTaken AT TIME ZONE 'Europe/London' AT TIME ZONE 'UTC' END AS ForecastTaken,
           CASE WHEN model <> 'AccuWeather' THEN stored
                ELSE CASE WHEN stored AT TIME ZONE 'Europe/London' AT TIME ZONE 'Europe/London' = stored
                 AND (stored AT TIME ZONE 'Europe/London' - INTERVAL 1 HOUR) AT TIME ZONE 'Europe/London' <> stored
                 AND (stored AT TIME ZONE 'Europe/London' + INTERVAL 1 HOUR) AT TIME ZONE 'Europe/London' <> stored
                THEN stored AT TIME ZONE 'Europe/London' AT TIME ZONE 'UTC' END END AS valid
    FROM timed
), hourly_utc AS (
    SELECT * REPLACE (CAST(valid AS DATE) AS "Date", strftime(valid, '%H:%M:%S') AS "Time")
    FROM clocks WHERE valid IS NOT NULL AND ForecastTaken IS NOT NULL
), compass AS (
    SELECT unnest(['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE',
                   'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW']) AS point,
           unnest(range(16)) * 22.5 AS deg
), obs AS (
    SELECT o.city, o."Date", o."Time", CAST(o.WindSpeed AS DOUBLE) AS speed, c.deg
    FROM observations o LEFT JOIN compass c ON upper(trim(o.WindDirection)) = c.point
), per_key AS (
    SELECT city, "Date", "Time", avg(speed) AS o_speed,
           avg(sin(radians(deg))) AS s, avg(cos(radians(deg))) AS c
    FROM obs GROUP BY city, "Date", "Time"
), observed AS (
    SELECT city, "Date", "Time", o_speed,
           CASE WHEN sqrt(s * s + c * c) > 1e-9
                THEN ((degrees(atan2(s, c)) % 360) + 360) % 360 END AS o_dir
    FROM per_key
), pairs AS (
    SELECT h.model,
           CAST(floor((epoch_us(h."Date" + TRY_CAST(h."Time" AS TIME)) - epoch_us(h.ForecastTaken))
                      / 3600000000.0) AS INTEGER) AS lead_hours,
           CASE WHEN h.model = 'MetOffice' THEN CAST(h.WindSpeed AS DOUBLE)
                ELSE CAST(h.WindSpeed AS DOUBLE) / 3.6 END - o.o_speed AS e,
           abs(CAST(h.WindDirection AS DOUBLE) - o.o_dir) % 360 AS d
    FROM hourly_utc h
    JOIN observed o ON h.city = o.city AND h."Date" = o."Date" AND h."Time" = o."Time"
)
SELECT model, lead_hours, count(e) AS n_speed, avg(e) AS speed_bias, avg(abs(e)) AS speed_mae,
       sqrt(avg(e * e)) AS speed_rmse, count(d) AS n_direction,
       avg(least(d, 360 - d)) AS direction_mae
FROM pairs WHERE lead_hours IS NOT NULL
GROUP BY model, lead_hours
HAVING count(e) > 0 OR count(d) > 0
