WITH per_time AS (
    SELECT city, "Date", "Time", count(*) AS n, min(CAST(Temperature AS DOUBLE)) AS tmin,
           max(CAST(Temperature AS DOUBLE)) AS tmax, avg(CAST(Temperature AS DOUBLE)) AS tmean,
           sum(CAST(AvgRainfall AS DOUBLE)) AS rsum, count(AvgRainfall) AS rn,
           max(CAST(MaxRainfall AS DOUBLE)) AS rmax
    FROM observations WHERE "Date" IS NOT NULL GROUP BY city, "Date", "Time"
)
SELECT city, "Date", sum(n) AS rows, count("Time") AS hours, min(tmin) AS temp_min,
       max(tmax) AS temp_max, avg(tmean) FILTER (WHERE "Time" IS NOT NULL) AS temp_mean,
       sum(rsum) / nullif(sum(rn), 0) AS rain_mean, max(rmax) AS rain_max
FROM per_time GROUP BY city, "Date"
