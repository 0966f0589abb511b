-- The Kaplan-Meier curve per channel; users last seen before 17 January have left.
WITH lives AS (
    SELECT user_id, max(day) - min(day) AS lifetime_days, max(day) < DATE '2024-01-17' AS has_left
    FROM {{counted_rows}}
    GROUP BY user_id
),
counts AS (
    SELECT source, lifetime_days,
           CAST(sum(count(*)) OVER (PARTITION BY source ORDER BY lifetime_days DESC) AS BIGINT) AS at_risk,
           count(*) FILTER (has_left) AS left_users, count(*) FILTER (NOT has_left) AS censored_users
    FROM lives JOIN {{first_contacts}} USING (user_id)
    GROUP BY source, lifetime_days
)
SELECT *, product(1 - left_users / at_risk) OVER (PARTITION BY source ORDER BY lifetime_days) AS survival FROM counts
