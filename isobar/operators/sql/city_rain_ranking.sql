WITH per_time AS (
    SELECT city, "Date", "Time", avg(CAST(AvgRainfall AS DOUBLE)) AS v
    FROM observations WHERE "Date" IS NOT NULL AND "Time" IS NOT NULL
    GROUP BY city, "Date", "Time"
), per_day AS (
    SELECT city, "Date", sum(v) AS day_rain FROM per_time GROUP BY city, "Date"
    HAVING sum(v) IS NOT NULL
), ranked AS (
    SELECT "Date", CAST(row_number() OVER (PARTITION BY "Date" ORDER BY day_rain DESC, city) AS INTEGER)
               AS rank, city, day_rain
    FROM per_day
)
SELECT * FROM ranked WHERE rank <= 5
