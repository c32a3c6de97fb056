WITH present AS (
    SELECT DISTINCT city, date_trunc('hour', "Date" + TRY_CAST("Time" AS TIME)) AS hour
    FROM observations WHERE "Date" IS NOT NULL AND "Time" IS NOT NULL
), lagged AS (
    SELECT city, hour, lag(hour) OVER (PARTITION BY city ORDER BY hour) AS before
    FROM present WHERE hour IS NOT NULL
)
SELECT city, before + INTERVAL 1 HOUR AS gap_start, hour - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch(hour) - epoch(before)) / 3600 - 1 AS BIGINT) AS missing_hours
FROM lagged
WHERE before IS NOT NULL AND hour - before > INTERVAL 1 HOUR
