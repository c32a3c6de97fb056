SELECT min(id) AS id, "Date", "Time", city, Temperature, WindSpeed, WindDirection,
       MaxRainfall, MinRainfall, AvgRainfall
FROM observations
GROUP BY "Date", "Time", city, Temperature, WindSpeed, WindDirection, MaxRainfall,
         MinRainfall, AvgRainfall
