WITH issues AS (
    SELECT * FROM (
        SELECT city, model, "Date", "Time", ForecastTaken,
               CAST(Temperature AS DOUBLE) AS t, CAST(RainProbability AS DOUBLE) AS p,
               CAST(RainVolume AS DOUBLE) AS r,
               row_number() OVER (PARTITION BY city, model, "Date", "Time", ForecastTaken
                                  ORDER BY id DESC) AS rn
        FROM hourly_forecast WHERE "Date" IS NOT NULL AND "Time" IS NOT NULL
    ) x WHERE rn = 1
), lagged AS (
    SELECT *, lag(ForecastTaken) OVER w AS prev_taken, lag(t) OVER w AS pt,
           lag(p) OVER w AS pp, lag(r) OVER w AS pr
    FROM issues
    WINDOW w AS (PARTITION BY city, model, "Date", "Time" ORDER BY ForecastTaken)
)
SELECT city, model, "Date", "Time", ForecastTaken, prev_taken,
       t - pt AS temp_change, p - pp AS prob_change, r - pr AS rain_change
FROM lagged WHERE prev_taken IS NOT NULL
