-- Each distinct message with the next one in the opposite direction.
WITH sent AS (SELECT DISTINCT * FROM {{exchanges}}),
waits AS (
    SELECT sent.time,
           CASE WHEN answer.time <= sent.time + INTERVAL 24 HOURS
               THEN (epoch_us(answer.time) - epoch_us(sent.time)) // 1000000
           END AS wait
    FROM sent ASOF LEFT JOIN sent AS answer
        ON answer.user_id = sent.receiver_id AND answer.receiver_id = sent.user_id AND answer.time > sent.time
)
SELECT CAST(date_trunc('week', time) AS DATE) AS event_week, count(*) AS messages, count(wait) AS answered,
       count(wait) / count(*) AS answer_rate, quantile_disc(wait, 0.5) AS median_wait_seconds
FROM waits
GROUP BY ALL
