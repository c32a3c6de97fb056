SELECT * FROM hourly_forecast
WHERE NOT coalesce(ForecastTaken < TIMESTAMP '2025-10-20 01:01:00', false)
