-- The running number of users online, after merging each user's overlapping five-minute spans.
WITH moments AS (
    SELECT time, lag(time) OVER by_time AS previous, lead(time) OVER by_time AS following
    FROM (SELECT DISTINCT user_id, time FROM {{counted_rows}})
    WINDOW by_time AS (PARTITION BY user_id ORDER BY time)
),
steps AS (
    SELECT time, 1 AS step FROM moments WHERE previous IS NULL OR time - previous > INTERVAL 5 MINUTES
    UNION ALL
    SELECT time + INTERVAL 5 MINUTES, -1 FROM moments WHERE following IS NULL OR following - time > INTERVAL 5 MINUTES
    UNION ALL
    SELECT unnest(range(TIMESTAMP '2023-11-01', TIMESTAMP '2024-01-31', INTERVAL 1 DAY)), 0
)
SELECT CAST(time AS DATE) AS event_date, CAST(max(online) AS BIGINT) AS peak_users,
       first(time ORDER BY online DESC, time) AS peak_at
FROM (SELECT time, sum(step) OVER (ORDER BY time) AS online FROM steps)
WHERE time >= DATE '2023-11-01' AND time < DATE '2024-01-31'
GROUP BY ALL
