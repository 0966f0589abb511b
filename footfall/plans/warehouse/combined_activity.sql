-- Every row of both logs, tagged by service.
SELECT 'feed' AS service, user_id, time, source, gender, age, os, country, city,
       post_id, action, CAST(NULL AS BIGINT) AS receiver_id, received_at
FROM feed_actions
UNION ALL
SELECT 'messages', user_id, time, source, gender, age, os, country, city, NULL, NULL, receiver_id, received_at
FROM message_actions
