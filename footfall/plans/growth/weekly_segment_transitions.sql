-- Each account's segment in a week matched with its segment in the week before.
WITH segments AS (
    SELECT user_id, week AS event_week,
           CASE WHEN count(DISTINCT service) = 2 THEN 'both_services' ELSE 'only_' || min(service) END AS segment
    FROM {{counted_rows}}
    WHERE user_id <> 0
    GROUP BY user_id, week
),
week_before AS (SELECT user_id, event_week + 7 AS event_week, segment AS old_segment FROM segments),
moves AS (
    SELECT event_week, coalesce(old_segment, 'inactive') AS from_segment, coalesce(segment, 'inactive') AS to_segment,
           count(*) AS users
    FROM segments FULL JOIN week_before USING (user_id, event_week)
    WHERE event_week < DATE '2024-01-29'
    GROUP BY ALL
)
SELECT *, users / sum(users) OVER (PARTITION BY event_week, from_segment) AS share FROM moves
