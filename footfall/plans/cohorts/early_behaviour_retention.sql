-- Retention on days 14 to 20, for users at or above and below each threshold of a first-week behaviour.
WITH users AS (
    SELECT user_id, bool_or(day - reg_date BETWEEN 14 AND 20) AS retained,
           count(DISTINCT day) FILTER (day - reg_date < 7) AS active_days,
           count(DISTINCT post_id) FILTER (day - reg_date < 7 AND action = 'view') AS posts_viewed,
           count(DISTINCT post_id) FILTER (day - reg_date < 7 AND action = 'like') AS posts_liked,
           count(DISTINCT receiver_id) FILTER (day - reg_date < 7) AS people_messaged
    FROM {{counted_rows}} AS counted JOIN {{first_contacts}} AS contacts USING (user_id)
    WHERE reg_date + 20 < DATE '2024-01-31'
    GROUP BY user_id
),
amounts AS (FROM users UNPIVOT (amount FOR behaviour IN (active_days, posts_viewed, posts_liked, people_messaged))),
targets AS (
    SELECT behaviour, unnest([1, 2, 3, 5, 7]) AS threshold
    FROM unnest(['active_days', 'posts_viewed', 'posts_liked', 'people_messaged']) AS behaviours(behaviour)
)
SELECT behaviour, threshold, count(*) FILTER (amount >= threshold) AS users,
       count(*) FILTER (amount >= threshold AND retained) AS retained_users,
       avg(CAST(retained AS INTEGER)) FILTER (amount >= threshold) AS retention,
       avg(CAST(retained AS INTEGER)) FILTER (amount < threshold) AS retention_below
FROM targets LEFT JOIN amounts USING (behaviour)
GROUP BY ALL
