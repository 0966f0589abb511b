-- One row per event that has a user and a time.
SELECT * EXCLUDE (received_at), CAST(time AS DATE) AS event_date,
       count(*) AS copies, min(received_at) AS first_received_at
FROM {{combined_activity}}
WHERE user_id IS NOT NULL AND time IS NOT NULL
GROUP BY ALL
