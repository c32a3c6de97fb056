WITH state AS (
    SELECT city, "Date", "Time",
           CASE WHEN bool_or(CAST(AvgRainfall AS DOUBLE) > 0) THEN 1
                WHEN max(CAST(AvgRainfall AS DOUBLE)) = 0 AND min(CAST(AvgRainfall AS DOUBLE)) = 0
                THEN 0 END AS o
    FROM observations GROUP BY city, "Date", "Time"
), pairs AS (
    SELECT h.model, CAST(h.RainProbability AS DOUBLE) AS p, s.o,
           floor((epoch_us(h."Date" + TRY_CAST(h."Time" AS TIME)) - epoch_us(h.ForecastTaken))
                 / 3600000000.0) AS lead_hours
    FROM hourly_forecast h
    JOIN state s ON h.city = s.city AND h."Date" = s."Date" AND h."Time" = s."Time"
    WHERE h.RainProbability IS NOT NULL AND s.o IS NOT NULL
)
SELECT model,
       CASE WHEN lead_hours <= 11 THEN '0-11' WHEN lead_hours <= 23 THEN '12-23' ELSE '24-47' END
           AS lead_band,
       count(*) AS n, avg((p / 100 - o) * (p / 100 - o)) AS brier, avg(CAST(o AS DOUBLE)) AS base_rate
FROM pairs WHERE lead_hours BETWEEN 0 AND 47
GROUP BY ALL
