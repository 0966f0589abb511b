-- The distinct on-time views of each hour, and those that a like follows within 30 minutes.
WITH actions AS (SELECT DISTINCT user_id, post_id, action, time FROM {{on_time_rows}} WHERE post_id IS NOT NULL),
outcomes AS (
    SELECT time, EXISTS (
               FROM actions AS likes
               WHERE likes.action = 'like' AND likes.user_id = seen.user_id AND likes.post_id = seen.post_id
                 AND likes.time BETWEEN seen.time AND seen.time + INTERVAL 30 MINUTES
           ) AS converted
    FROM actions AS seen
    WHERE action = 'view'
)
SELECT date_trunc('hour', time) AS hour_start, count(*) AS views, count(*) FILTER (converted) AS converted_views,
       converted_views / views AS conversion
FROM outcomes
GROUP BY 1
