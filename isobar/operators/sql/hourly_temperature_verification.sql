WITH observed AS (
    SELECT city, "Date", "Time", avg(CAST(Temperature AS DOUBLE)) AS o
    FROM observations GROUP BY city, "Date", "Time"
    HAVING avg(CAST(Temperature AS DOUBLE)) IS NOT NULL
), pairs AS (
    SELECT h.model,
           CAST(floor((epoch_us(h."Date" + TRY_CAST(h."Time" AS TIME)) - epoch_us(h.ForecastTaken))
                      / 3600000000.0) AS INTEGER) AS lead_hours,
           CAST(h.Temperature AS DOUBLE) AS f, o.o
    FROM hourly_forecast h
    JOIN observed o ON h.city = o.city AND h."Date" = o."Date" AND h."Time" = o."Time"
    WHERE h.Temperature IS NOT NULL
)
SELECT model, lead_hours, count(*) AS n, avg(f - o) AS bias, avg(abs(f - o)) AS mae,
       sqrt(avg((f - o) * (f - o))) AS rmse
FROM pairs WHERE lead_hours IS NOT NULL
GROUP BY model, lead_hours
