-- Sessions numbered by counting, row by row, the pauses of more than 30 minutes.
WITH paused AS (
    SELECT *, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) > INTERVAL 30 MINUTES AS after_pause
    FROM {{counted_rows}}
),
numbered AS (
    SELECT *, 1 + count(nullif(after_pause, false)) OVER (PARTITION BY user_id ORDER BY time) AS session_number
    FROM paused
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, session_number,
       count(*) FILTER (service = 'feed') AS feed_rows, count(*) FILTER (service = 'messages') AS message_rows,
       count(DISTINCT post_id) AS posts
FROM numbered
GROUP BY ALL
