-- Pairs of user and channel by the complete week of their earliest row.
SELECT week AS reg_week, source, count(*) AS new_users
FROM (FROM {{counted_rows}} QUALIFY row_number() OVER (PARTITION BY user_id, source ORDER BY time) = 1)
WHERE week < DATE '2024-01-29'
GROUP BY ALL
