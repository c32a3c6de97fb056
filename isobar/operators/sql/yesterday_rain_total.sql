SELECT DATE '2025-10-26' AS day, sum(CAST(RainVolume AS DOUBLE)) AS total
FROM hourly_forecast
WHERE model = 'MetOffice' AND "Date" = DATE '2025-10-26'
