-- Days 0 to 20 of each user, as far as they are over, and whether the user was active on each.
SELECT offsets.*, active.day IS NOT NULL AS is_active
FROM (SELECT user_id, source, reg_date, unnest(range(21)) AS n_days FROM {{first_contacts}}) AS offsets
LEFT JOIN (SELECT DISTINCT user_id, day FROM {{counted_rows}}) AS active
    ON active.user_id = offsets.user_id AND active.day = reg_date + CAST(n_days AS INTEGER)
WHERE reg_date + CAST(n_days AS INTEGER) < DATE '2024-01-31'
