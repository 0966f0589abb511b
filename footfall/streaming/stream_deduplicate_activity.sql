-- The distinct events with a user that arrived within 14 days of their time.
SELECT DISTINCT * EXCLUDE (received_at)
FROM {{combined_activity}}
WHERE user_id IS NOT NULL AND received_at BETWEEN time AND time + INTERVAL 14 DAYS
