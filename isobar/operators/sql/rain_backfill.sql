SELECT id, "Date", city, model, ForecastTaken, MinTemperature, MaxTemperature, WindSpeed,
       WindDirection, RainProbability,
       CASE WHEN "Date" = DATE '2025-10-26'
            THEN (SELECT sum(CAST(RainVolume AS DOUBLE)) FROM hourly_forecast
                  WHERE model = 'MetOffice' AND "Date" = DATE '2025-10-26')
            ELSE CAST(RainVolume AS DOUBLE) END AS RainVolume
FROM daily_forecast
