-- The rows of each log by date of arrival and date of the event, with the runs in which they arrived.
SELECT service, CAST(received_at AS DATE) AS received_date, CAST(time AS DATE) AS event_date,
       count(*) AS row_count, count(DISTINCT user_id) AS users, max(received_at) AS last_received_at,
       min(run) AS first_run, max(run) AS last_run
FROM (
    SELECT *,
           CASE WHEN received_at < '2024-01-17 11:00' THEN 1 WHEN received_at < '2024-01-24 11:00' THEN 2 ELSE 3 END AS run
    FROM {{combined_activity}}
)
GROUP BY ALL
