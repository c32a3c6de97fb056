WITH h AS (
    SELECT city, "Time", ForecastTaken, CAST(RainVolume AS DOUBLE) AS v
    FROM hourly_forecast WHERE model = 'MetOffice' AND "Date" = DATE '2025-10-26'
), latest AS (
    SELECT city, "Time", max(ForecastTaken) AS ft FROM h GROUP BY city, "Time"
), hour_value AS (
    SELECT h.city, h."Time", max(h.v) AS v
    FROM h JOIN latest l
      ON h.city = l.city AND h."Time" IS NOT DISTINCT FROM l."Time" AND h.ForecastTaken = l.ft
    GROUP BY h.city, h."Time"
), totals AS (
    SELECT city, sum(v) AS total FROM hour_value GROUP BY city
)
SELECT d.id, d."Date", d.city, d.model, d.ForecastTaken, d.MinTemperature, d.MaxTemperature,
       d.WindSpeed, d.WindDirection, d.RainProbability,
       CASE WHEN d.model = 'MetOffice' AND d."Date" = DATE '2025-10-26' THEN t.total
            ELSE CAST(d.RainVolume AS DOUBLE) END AS RainVolume
FROM daily_forecast d LEFT JOIN totals t ON d.city = t.city
