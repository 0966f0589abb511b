-- Each hour's users against the quartiles of the same hour on the 14 dates before.
WITH calendar AS (
    SELECT unnest(['feed', 'messages']) AS service, hour_start
    FROM range(TIMESTAMP '2023-11-01', TIMESTAMP '2024-01-31', INTERVAL 1 HOUR) AS hours(hour_start)
),
counts AS (
    SELECT service, hour_start, count(DISTINCT user_id) AS users
    FROM calendar
    LEFT JOIN (SELECT *, date_trunc('hour', time) AS hour_start FROM {{counted_rows}}) USING (service, hour_start)
    GROUP BY ALL
),
quartiles AS (
    SELECT now.service, now.hour_start, now.users,
           list(past.users ORDER BY past.users)[4] AS q1, list(past.users ORDER BY past.users)[11] AS q3
    FROM counts AS now
    JOIN counts AS past
        ON past.service = now.service AND hour(past.hour_start) = hour(now.hour_start)
        AND date_diff('day', past.hour_start, now.hour_start) BETWEEN 1 AND 14
    WHERE now.hour_start >= DATE '2023-11-15'
    GROUP BY ALL
)
SELECT *,
       CASE WHEN users < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN users > q3 + 1.5 * (q3 - q1) THEN 'high' ELSE 'normal' END
           AS status
FROM quartiles
