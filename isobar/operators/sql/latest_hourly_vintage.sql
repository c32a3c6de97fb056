SELECT city, model, "Date", "Time", ForecastTaken, id,
       CAST(Temperature AS DOUBLE) AS Temperature, CAST(WindSpeed AS DOUBLE) AS WindSpeed,
       CAST(WindDirection AS DOUBLE) AS WindDirection,
       CAST(RainProbability AS DOUBLE) AS RainProbability, CAST(RainVolume AS DOUBLE) AS RainVolume
FROM (
    SELECT *, row_number() OVER (PARTITION BY city, model, "Date", "Time"
                                 ORDER BY ForecastTaken DESC, id DESC) AS rn
    FROM hourly_forecast WHERE "Date" IS NOT NULL AND "Time" IS NOT NULL
) ranked
WHERE rn = 1
