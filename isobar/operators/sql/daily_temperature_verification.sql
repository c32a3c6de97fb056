WITH per_time AS (
    SELECT city, "Date", "Time", max(CAST(Temperature AS DOUBLE)) AS tmax,
           min(CAST(Temperature AS DOUBLE)) AS tmin
    FROM observations WHERE "Time" IS NOT NULL AND Temperature IS NOT NULL
    GROUP BY city, "Date", "Time"
), extremes AS (
    SELECT city, "Date", max(tmax) AS obs_max, min(tmin) AS obs_min
    FROM per_time GROUP BY city, "Date" HAVING count(*) >= 18
), scored AS (
    SELECT d.model, CAST(d."Date" - CAST(d.ForecastTaken AS DATE) AS INTEGER) AS lead_days,
           CAST(d.MaxTemperature AS DOUBLE) - e.obs_max AS dmax,
           CAST(d.MinTemperature AS DOUBLE) - e.obs_min AS dmin
    FROM daily_forecast d JOIN extremes e ON d.city = e.city AND d."Date" = e."Date"
)
SELECT model, lead_days, count(dmax) AS n_max, avg(abs(dmax)) AS mae_max, avg(dmax) AS bias_max,
       count(dmin) AS n_min, avg(abs(dmin)) AS mae_min, avg(dmin) AS bias_min
FROM scored GROUP BY model, lead_days
