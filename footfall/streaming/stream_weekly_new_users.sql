-- Pairs of user and channel by the week of their earliest row, over all rows.
SELECT CAST(date_trunc('week', time) AS DATE) AS reg_week, source, count(*) AS new_users
FROM (
    FROM {{combined_activity}}
    WHERE user_id IS NOT NULL AND time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, source ORDER BY time) = 1
)
GROUP BY ALL
