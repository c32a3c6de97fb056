WITH kept AS (
    SELECT * FROM daily_forecast
    WHERE NOT coalesce(ForecastTaken < TIMESTAMP '2025-10-06 01:01:00', false)
), days AS (
    SELECT CAST(d AS DATE) AS day
    FROM range(TIMESTAMP '2025-10-20 00:00:00', TIMESTAMP '2025-10-27 00:00:00', INTERVAL 1 DAY) t(d)
), totals AS (
    SELECT days.day,
           (SELECT sum(CAST(h.RainVolume AS DOUBLE)) FROM hourly_forecast h
            WHERE h.model = 'MetOffice' AND h."Date" = days.day
              AND NOT coalesce(h.ForecastTaken <
                  CAST(days.day AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 61 MINUTE - INTERVAL 7 DAY,
                  false)) AS total
    FROM days
)
SELECT k.id, k."Date", k.city, k.model, k.ForecastTaken, k.MinTemperature, k.MaxTemperature,
       k.WindSpeed, k.WindDirection, k.RainProbability,
       CASE WHEN t.day IS NOT NULL THEN t.total ELSE CAST(k.RainVolume AS DOUBLE) END AS RainVolume
FROM kept k LEFT JOIN totals t ON k."Date" = t.day
