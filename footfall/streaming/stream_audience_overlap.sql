-- The segments over all rows that have a time.
WITH users AS (
    SELECT bool_or(service = 'feed') AS reads, bool_or(service = 'messages') AS writes
    FROM {{combined_activity}}
    WHERE user_id <> 0 AND time IS NOT NULL
    GROUP BY user_id
)
SELECT count(*) FILTER (reads AND writes) AS both_services, count(*) FILTER (NOT writes) AS only_feed,
       count(*) FILTER (NOT reads) AS only_messages, count(*) AS all_users
FROM users
