-- Each distinct like joined to all earlier views of its user and post.
WITH actions AS (SELECT DISTINCT user_id, post_id, action, time FROM {{counted_rows}} WHERE post_id IS NOT NULL)
SELECT likes.user_id, likes.post_id, likes.time AS like_time, max(views.time) AS view_time,
       (epoch_us(like_time) - epoch_us(view_time)) // 1000000 AS delay_seconds, count(views.time) AS earlier_views
FROM (FROM actions WHERE action = 'like') AS likes
LEFT JOIN (FROM actions WHERE action = 'view') AS views
    ON views.user_id = likes.user_id AND views.post_id = likes.post_id AND views.time <= likes.time
GROUP BY likes.user_id, likes.post_id, likes.time
