WITH per_hour AS (
    SELECT city, model, ForecastTaken, "Date", "Time", avg(CAST(RainVolume AS DOUBLE)) AS v
    FROM hourly_forecast WHERE "Date" IS NOT NULL AND "Time" IS NOT NULL
    GROUP BY city, model, ForecastTaken, "Date", "Time"
), per_day AS (
    SELECT city, model, ForecastTaken, "Date", count(v) AS hours, sum(v) AS hourly_sum
    FROM per_hour GROUP BY city, model, ForecastTaken, "Date"
), daily AS (
    SELECT city, model, ForecastTaken, "Date", avg(CAST(RainVolume AS DOUBLE)) AS daily_rain
    FROM daily_forecast GROUP BY city, model, ForecastTaken, "Date"
)
SELECT d.city, d.model, d.ForecastTaken, d."Date", d.daily_rain, p.hourly_sum,
       d.daily_rain - p.hourly_sum AS diff
FROM daily d JOIN per_day p
  ON d.city = p.city AND d.model = p.model AND d.ForecastTaken = p.ForecastTaken
 AND d."Date" = p."Date"
WHERE p.hours = 24 AND d.daily_rain IS NOT NULL
