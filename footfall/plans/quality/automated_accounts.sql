-- The rows in the 60 seconds from each row, and the hours with a row on its date.
WITH paces AS (
    SELECT user_id,
           count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(time) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING)
               AS minute_rows,
           count(DISTINCT hour(time)) OVER (PARTITION BY user_id, day) AS day_hours
    FROM {{counted_rows}}
)
SELECT user_id, max(minute_rows) AS peak_minute_rows, CAST(max(day_hours) AS INTEGER) AS peak_day_hours,
       count(*) AS actions, count(*) / (SELECT count(*) FROM paces) AS share
FROM paces
GROUP BY user_id
HAVING peak_minute_rows >= 30 OR peak_day_hours >= 20
