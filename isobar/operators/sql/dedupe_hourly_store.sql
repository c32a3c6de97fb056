SELECT min(id) AS id, "Date", "Time", city, model, ForecastTaken, Temperature, WindSpeed,
       WindDirection, RainProbability, RainVolume
FROM hourly_forecast
GROUP BY "Date", "Time", city, model, ForecastTaken, Temperature, WindSpeed, WindDirection,
         RainProbability, RainVolume
