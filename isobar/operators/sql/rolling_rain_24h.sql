WITH hours AS (
    SELECT city, "Date", "Time", avg(CAST(AvgRainfall AS DOUBLE)) AS hour_rain,
           "Date" + TRY_CAST("Time" AS TIME) AS t
    FROM observations WHERE "Date" IS NOT NULL AND "Time" IS NOT NULL
    GROUP BY city, "Date", "Time"
)
SELECT a.city, a."Date", a."Time", a.hour_rain, sum(b.hour_rain) AS rain_24h,
       CAST(count(b.hour_rain) AS INTEGER) AS hours_present
FROM hours a JOIN hours b
  ON a.city = b.city AND b.t > a.t - INTERVAL 24 HOUR AND b.t <= a.t
WHERE a.t IS NOT NULL
GROUP BY a.city, a."Date", a."Time", a.hour_rain
