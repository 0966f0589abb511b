-- The messages of each unordered pair of users.
SELECT least(user_id, receiver_id) AS user_a, greatest(user_id, receiver_id) AS user_b,
       count(*) FILTER (user_id < receiver_id) AS a_to_b, count(*) FILTER (user_id > receiver_id) AS b_to_a,
       count(DISTINCT user_id) = 2 AS mutual, min(time) AS first_time, max(time) AS last_time,
       count(DISTINCT CAST(time AS DATE)) AS active_days, first(user_id ORDER BY time, user_id) AS opened_by
FROM {{exchanges}}
GROUP BY ALL
