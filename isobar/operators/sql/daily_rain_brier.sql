WITH per_time AS (
    SELECT city, "Date", "Time", max(CAST(AvgRainfall AS DOUBLE)) AS mx
    FROM observations
    WHERE "Date" IS NOT NULL AND "Time" IS NOT NULL AND AvgRainfall IS NOT NULL
    GROUP BY city, "Date", "Time"
), per_day AS (
    SELECT city, "Date", count(*) AS times, max(mx) AS mx FROM per_time GROUP BY city, "Date"
), observed AS (
    SELECT city, "Date", CASE WHEN mx > 0 THEN 1 ELSE 0 END AS o FROM per_day WHERE times >= 18
), pairs AS (
    SELECT d.model, CAST(d."Date" - CAST(d.ForecastTaken AS DATE) AS INTEGER) AS lead_days,
           CAST(d.RainProbability AS DOUBLE) AS p, o.o
    FROM daily_forecast d JOIN observed o ON d.city = o.city AND d."Date" = o."Date"
    WHERE d.RainProbability IS NOT NULL
)
SELECT model, lead_days, count(*) AS n, avg((p / 100 - o) * (p / 100 - o)) AS brier,
       avg(CAST(o AS DOUBLE)) AS base_rate
FROM pairs WHERE lead_days BETWEEN 0 AND 13
GROUP BY model, lead_days
