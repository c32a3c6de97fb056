WITH observed AS (
    SELECT city, "Date", "Time", avg(CAST(Temperature AS DOUBLE)) AS o
    FROM observations GROUP BY city, "Date", "Time"
    HAVING avg(CAST(Temperature AS DOUBLE)) IS NOT NULL
), pairs AS (
    SELECT h.city, h.model,
           floor((epoch_us(h."Date" + TRY_CAST(h."Time" AS TIME)) - epoch_us(h.ForecastTaken))
                 / 3600000000.0) AS lead_hours,
           CAST(h.Temperature AS DOUBLE) AS f, o.o
    FROM hourly_forecast h
    JOIN observed o ON h.city = o.city AND h."Date" = o."Date" AND h."Time" = o."Time"
    WHERE h.Temperature IS NOT NULL
), scored AS (
    SELECT city, model, count(*) AS n, avg(abs(f - o)) AS mae
    FROM pairs WHERE lead_hours BETWEEN 0 AND 23 GROUP BY city, model
)
SELECT city, model, n, mae,
       CAST(row_number() OVER (PARTITION BY city ORDER BY mae, model) AS INTEGER) AS rank
FROM scored
