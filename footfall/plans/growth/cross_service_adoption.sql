-- The days between each user's first dates in the two services.
WITH users AS (
    SELECT min(week) AS cohort_week, min(day) FILTER (service = 'feed') AS feed,
           min(day) FILTER (service = 'messages') AS messages, abs(feed - messages) AS lag_days
    FROM {{counted_rows}}
    GROUP BY user_id
)
SELECT cohort_week,
       CASE WHEN feed = messages THEN 'both' WHEN messages IS NULL OR feed < messages THEN 'feed' ELSE 'messages' END
           AS first_service,
       count(*) AS users, count(lag_days) AS adopters, count(*) FILTER (lag_days <= 7) AS adopters_7d,
       quantile_disc(lag_days, 0.5) AS median_lag_days
FROM users
GROUP BY ALL
