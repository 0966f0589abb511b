-- Each complete week's actions by kind.
SELECT week AS event_week,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (service = 'feed' AND (action IS NULL OR action NOT IN ('view', 'like'))) AS other_feed,
       count(*) FILTER (service = 'messages') AS messages,
       count(DISTINCT user_id) FILTER (service = 'messages') AS senders,
       count(DISTINCT receiver_id) AS receivers,
       likes / nullif(views, 0) AS like_rate
FROM {{counted_rows}}
WHERE week < DATE '2024-01-29'
GROUP BY week
