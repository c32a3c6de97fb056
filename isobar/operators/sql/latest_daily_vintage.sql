SELECT city, model, "Date", ForecastTaken, id,
       CAST(MinTemperature AS DOUBLE) AS MinTemperature,
       CAST(MaxTemperature AS DOUBLE) AS MaxTemperature, CAST(WindSpeed AS DOUBLE) AS WindSpeed,
       CAST(WindDirection AS DOUBLE) AS WindDirection,
       CAST(RainProbability AS DOUBLE) AS RainProbability, CAST(RainVolume AS DOUBLE) AS RainVolume
FROM (
    SELECT *, row_number() OVER (PARTITION BY city, model, "Date"
                                 ORDER BY ForecastTaken DESC, id DESC) AS rn
    FROM daily_forecast WHERE "Date" IS NOT NULL
) ranked
WHERE rn = 1
