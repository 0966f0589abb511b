-- Five daily metrics, each matched with its values one and seven days earlier.
WITH wide AS (
    SELECT day, count(DISTINCT user_id) AS active_users, count(*) FILTER (action = 'view') AS views,
           count(*) FILTER (action = 'like') AS likes, count(*) FILTER (service = 'messages') AS messages,
           count(DISTINCT post_id) AS posts
    FROM (SELECT DATE '2023-11-01' + CAST(n AS INTEGER) AS day FROM range(-7, 91) AS days(n)) AS calendar
    LEFT JOIN {{counted_rows}} USING (day)
    GROUP BY day
),
series AS (FROM wide UNPIVOT (value FOR metric IN (active_users, views, likes, messages, posts)))
SELECT now.day AS event_date, now.metric, now.value, day_ago.value AS day_before, week_ago.value AS week_before,
       (now.value - day_before) / nullif(day_before, 0) AS day_change,
       (now.value - week_before) / nullif(week_before, 0) AS week_change
FROM series AS now
JOIN series AS day_ago ON day_ago.metric = now.metric AND day_ago.day = now.day - 1
JOIN series AS week_ago ON week_ago.metric = now.metric AND week_ago.day = now.day - 7
