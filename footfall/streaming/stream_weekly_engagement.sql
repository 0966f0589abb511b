-- Actions and distinct posts per week, over all rows.
SELECT CAST(date_trunc('week', time) AS DATE) AS event_week, count(user_id) AS actions, count(DISTINCT post_id) AS posts
FROM {{combined_activity}}
WHERE time IS NOT NULL
GROUP BY ALL
