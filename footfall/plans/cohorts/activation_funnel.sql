-- The users who reach each step in turn within 168 hours of their first row.
WITH newcomers AS {{first_contacts}},
early AS (
    SELECT user_id, time, service, action
    FROM {{counted_rows}} JOIN newcomers USING (user_id)
    WHERE time < start + INTERVAL 168 HOURS
),
viewers AS (SELECT user_id, min(time) AS viewed_at FROM early WHERE action = 'view' GROUP BY user_id),
likers AS (
    SELECT user_id, min(time) AS liked_at
    FROM early JOIN viewers USING (user_id)
    WHERE action = 'like' AND time >= viewed_at
    GROUP BY user_id
),
writers AS (
    SELECT user_id, min(time) AS wrote_at
    FROM early JOIN likers USING (user_id)
    WHERE service = 'messages' AND time >= liked_at
    GROUP BY user_id
)
SELECT cohort_week, count(*) AS users, count(viewed_at) AS viewed, count(liked_at) AS liked, count(wrote_at) AS messaged
FROM newcomers LEFT JOIN viewers USING (user_id) LEFT JOIN likers USING (user_id) LEFT JOIN writers USING (user_id)
GROUP BY cohort_week
