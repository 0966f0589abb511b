-- The cells summed by age band.
SELECT category AS age, users, share, replace(format('{:,}', users), ',', ' ') AS users_label,
    printf('%.0f%%', share * 100) AS share_label
FROM {{demographic_report}} WHERE dimension = 'age'
