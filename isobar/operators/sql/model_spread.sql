WITH latest AS (
    SELECT * FROM (
        SELECT city, model, "Date", "Time", CAST(Temperature AS DOUBLE) AS Temperature,
               CAST(RainProbability AS DOUBLE) AS RainProbability,
               row_number() OVER (PARTITION BY city, model, "Date", "Time"
                                  ORDER BY ForecastTaken DESC, id DESC) AS rn
        FROM hourly_forecast WHERE "Date" IS NOT NULL AND "Time" IS NOT NULL
    ) x WHERE rn = 1
)
SELECT city, "Date", "Time", CAST(count(Temperature) AS INTEGER) AS n_models,
       min(Temperature) AS temp_min, max(Temperature) AS temp_max,
       max(Temperature) - min(Temperature) AS spread,
       CAST(count(*) FILTER (WHERE RainProbability >= 50) AS INTEGER) AS models_wet
FROM latest
GROUP BY city, "Date", "Time"
HAVING count(Temperature) >= 2
