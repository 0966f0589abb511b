-- Each week's users matched with those of the week before.
WITH active AS (
    SELECT user_id, week AS event_week, week = min(week) OVER (PARTITION BY user_id) AS is_new
    FROM {{counted_rows}}
    GROUP BY user_id, week
),
week_before AS (SELECT user_id, event_week + 7 AS event_week, true AS was_active FROM active)
SELECT event_week, count(is_new) AS active_users, count(*) FILTER (is_new) AS new_users,
       count(is_new) FILTER (was_active) AS retained_users,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS returned_users,
       count(*) FILTER (is_new IS NULL) AS lost_users,
       (new_users + returned_users) / nullif(lost_users, 0) AS quick_ratio
FROM active FULL JOIN week_before USING (user_id, event_week)
WHERE event_week < DATE '2024-01-29'
GROUP BY event_week
