-- The sessions of the on-time rows.
WITH paused AS (
    SELECT *, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) > INTERVAL 30 MINUTES AS after_pause
    FROM {{on_time_rows}}
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end,
       count(*) FILTER (service = 'feed') AS feed_rows, count(*) FILTER (service = 'messages') AS message_rows
FROM (SELECT *, count(nullif(after_pause, false)) OVER (PARTITION BY user_id ORDER BY time) AS pauses FROM paused)
GROUP BY user_id, pauses
