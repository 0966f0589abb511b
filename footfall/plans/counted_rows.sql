-- The rows of both logs that have a user and a time before the report date, with their day and week.
SELECT *, CAST(time AS DATE) AS day, CAST(date_trunc('week', time) AS DATE) AS week
FROM {{combined_activity}}
WHERE user_id IS NOT NULL AND time < DATE '2024-01-31'
