-- The rows with a user that arrived within 24 hours of their time.
SELECT *
FROM {{combined_activity}}
WHERE user_id IS NOT NULL AND received_at BETWEEN time AND time + INTERVAL 24 HOURS
