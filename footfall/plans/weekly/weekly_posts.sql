-- Distinct posts per complete week in which the feed has a row.
SELECT CAST(date_trunc('week', time) AS DATE) AS event_week, count(DISTINCT post_id) AS posts
FROM feed_actions
WHERE time < DATE '2024-01-29'
GROUP BY ALL
