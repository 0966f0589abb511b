-- Activity per user, service and date, from all three loads at once.
SELECT user_id, service, CAST(time AS DATE) AS event_date,
       count(*) AS actions, min(time) AS first_time, max(time) AS last_time,
       max(CASE WHEN received_at < DATE '2024-01-17' THEN 1 WHEN received_at < DATE '2024-01-24' THEN 2 ELSE 3 END)
           AS last_load
FROM {{combined_activity}}
WHERE user_id IS NOT NULL AND time IS NOT NULL
GROUP BY ALL
