-- The segments as set operations on the accounts of each log.
WITH readers AS (SELECT user_id FROM feed_actions WHERE user_id <> 0 AND time < DATE '2024-01-31'),
writers AS (SELECT user_id FROM message_actions WHERE user_id <> 0 AND time < DATE '2024-01-31')
SELECT (SELECT count(*) FROM (FROM readers INTERSECT FROM writers)) AS both_services,
       (SELECT count(*) FROM (FROM readers EXCEPT FROM writers)) AS only_feed,
       (SELECT count(*) FROM (FROM writers EXCEPT FROM readers)) AS only_messages,
       (SELECT count(*) FROM (FROM readers UNION FROM writers)) AS all_users,
       (SELECT CAST(max(time) AS DATE) FROM feed_actions WHERE time < DATE '2024-01-31') AS max_date
