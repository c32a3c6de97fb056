SELECT * FROM daily_forecast
WHERE NOT coalesce(ForecastTaken < TIMESTAMP '2025-10-06 01:01:00', false)
