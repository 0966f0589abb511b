-- The sessions that start in each complete week, by the services that they use.
WITH kinds AS (
    SELECT CAST(date_trunc('week', session_start) AS DATE) AS event_week,
           CASE WHEN message_rows = 0 THEN 'only_feed' WHEN feed_rows = 0 THEN 'only_messages' ELSE 'both_services' END
               AS segment,
           count(*) AS sessions, CAST(sum(feed_rows + message_rows) AS BIGINT) AS actions,
           quantile_disc((epoch_us(session_end) - epoch_us(session_start)) // 1000000, 0.5) AS median_seconds
    FROM {{user_sessions}}
    WHERE session_start < DATE '2024-01-29'
    GROUP BY ALL
)
SELECT *, sessions / sum(sessions) OVER (PARTITION BY event_week) AS share FROM kinds
