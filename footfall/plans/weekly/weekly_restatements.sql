-- Each week's metrics over all rows, and over those that had arrived by 11:00 on the Monday after it.
WITH used AS (
    SELECT *, CAST(date_trunc('week', time) AS DATE) AS week FROM {{combined_activity}} WHERE time < DATE '2024-01-29'
),
weeks AS (SELECT DISTINCT week AS event_week, week + INTERVAL '7 days 11 hours' AS deadline FROM used),
pairs AS (
    SELECT event_week, min(week) FILTER (received_at <= deadline) AS reported_week, min(week) AS final_week
    FROM weeks JOIN used ON week <= event_week
    WHERE user_id IS NOT NULL
    GROUP BY event_week, user_id, source
),
figures AS (
    SELECT event_week, 'actions' AS metric, count(user_id) FILTER (received_at <= deadline) AS reported_value,
           count(user_id) AS final_value
    FROM weeks JOIN used ON week = event_week
    GROUP BY event_week
    UNION ALL
    SELECT event_week, 'posts', count(DISTINCT post_id) FILTER (received_at <= deadline), count(DISTINCT post_id)
    FROM weeks JOIN used ON week = event_week
    GROUP BY event_week
    UNION ALL
    SELECT event_week, 'new_users', count(*) FILTER (reported_week = event_week),
           count(*) FILTER (final_week = event_week)
    FROM weeks LEFT JOIN pairs USING (event_week)
    GROUP BY event_week
)
SELECT *, final_value - reported_value AS revision FROM figures
