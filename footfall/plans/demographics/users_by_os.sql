-- The cells summed by operating system.
SELECT category AS os, users, share, replace(format('{:,}', users), ',', ' ') AS users_label,
    printf('%.0f%%', share * 100) AS share_label
FROM {{demographic_report}} WHERE dimension = 'os'
