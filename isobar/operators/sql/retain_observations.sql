SELECT * FROM observations
WHERE NOT coalesce(CAST("Date" AS TIMESTAMP) < TIMESTAMP '2025-10-06 01:01:00', false)
