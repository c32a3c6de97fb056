WITH observed AS (
    SELECT city, "Date", "Time", avg(CAST(Temperature AS DOUBLE)) AS o
    FROM observations GROUP BY city, "Date", "Time"
    HAVING avg(CAST(Temperature AS DOUBLE)) IS NOT NULL
), pairs AS (
    SELECT h.city, h.model,
           CAST(floor((epoch_us(h."Date" + TRY_CAST(h."Time" AS TIME)) - epoch_us(h.ForecastTaken))
                      / 3600000000.0) AS INTEGER) AS lead_hours,
           CAST(h.Temperature AS DOUBLE) AS f, o.o
    FROM hourly_forecast h
    JOIN observed o ON h.city = o.city AND h."Date" = o."Date" AND h."Time" = o."Time"
    WHERE h.Temperature IS NOT NULL
), window_pairs AS (
    SELECT * FROM pairs WHERE lead_hours BETWEEN 0 AND 47
), fit AS (
    SELECT city, model, count(*) AS n, regr_intercept(o, f) AS a, regr_slope(o, f) AS b,
           sqrt(avg((f - o) * (f - o))) AS rmse_raw
    FROM window_pairs GROUP BY city, model
    HAVING count(*) >= 30 AND min(f) < max(f)
)
SELECT fit.city, fit.model, fit.n, fit.a, fit.b, fit.rmse_raw,
       sqrt(avg((fit.a + fit.b * p.f - p.o) * (fit.a + fit.b * p.f - p.o))) AS rmse_fit
FROM fit JOIN window_pairs p ON p.city = fit.city AND p.model = fit.model
GROUP BY fit.city, fit.model, fit.n, fit.a, fit.b, fit.rmse_raw
