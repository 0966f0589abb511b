-- Users by their number of active dates among the last 28.
WITH per_user AS (
    SELECT scope, user_id, count(*) AS days FROM {{scoped_days}} WHERE day >= DATE '2024-01-03' GROUP BY ALL
),
levels AS (
    SELECT unnest(['feed', 'messages', 'app']) AS scope, CAST(n AS INTEGER) AS active_days FROM range(1, 29) AS days(n)
)
SELECT scope, active_days, count(*) FILTER (days = active_days) AS users,
       count(*) FILTER (days >= active_days) AS users_at_least, users / nullif(count(user_id), 0) AS share
FROM levels LEFT JOIN per_user USING (scope)
GROUP BY scope, active_days
