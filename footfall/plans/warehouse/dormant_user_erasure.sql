-- What erasing the users from whom nothing was received for 60 days does to each table and date.
WITH dormant AS (
    SELECT user_id FROM {{combined_activity}} WHERE user_id <> 0 GROUP BY ALL HAVING max(received_at) < '2023-12-02'
),
dated AS (
    SELECT 'feed_actions' AS table_name, time, user_id AS owner, NULL AS mention FROM feed_actions
    UNION ALL
    SELECT 'message_actions', time, user_id, receiver_id FROM message_actions
    UNION ALL
    SELECT 'feed_posts', published_at, NULL, author_id FROM feed_posts
)
SELECT table_name, CAST(time AS DATE) AS row_date, count(*) AS rows_before, count(owners.user_id) AS deleted_rows,
       count(mentioned.user_id) FILTER (owners.user_id IS NULL) AS blanked_rows,
       count(*) - count(owners.user_id) AS rows_after
FROM dated
LEFT JOIN dormant AS owners ON owner = owners.user_id
LEFT JOIN dormant AS mentioned ON mention = mentioned.user_id
GROUP BY ALL
