-- Every account with its rows in each log.
SELECT user_id,
       CASE WHEN message_rows = 0 THEN 'only_feed' WHEN feed_rows = 0 THEN 'only_messages' ELSE 'both_services' END
           AS segment,
       feed_rows, message_rows, first_date, last_date
FROM (
    SELECT user_id, count(*) FILTER (service = 'feed') AS feed_rows,
           count(*) FILTER (service = 'messages') AS message_rows, min(day) AS first_date, max(day) AS last_date
    FROM {{counted_rows}}
    WHERE user_id <> 0
    GROUP BY user_id
)
