SELECT min(id) AS id, "Date", city, model, ForecastTaken, MinTemperature, MaxTemperature,
       WindSpeed, WindDirection, RainProbability, RainVolume
FROM daily_forecast
GROUP BY "Date", city, model, ForecastTaken, MinTemperature, MaxTemperature, WindSpeed,
         WindDirection, RainProbability, RainVolume
