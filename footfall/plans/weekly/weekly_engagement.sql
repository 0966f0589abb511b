-- Actions and distinct posts per complete week.
SELECT CAST(date_trunc('week', time) AS DATE) AS event_week, count(user_id) AS actions,
       printf('%.1f', count(user_id) / 1e6) AS actions_millions, count(DISTINCT post_id) AS posts
FROM {{combined_activity}}
WHERE time < DATE '2024-01-29'
GROUP BY ALL
