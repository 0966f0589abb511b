-- The 15 city names with the greatest sums of cells.
SELECT category AS city, users, replace(format('{:,}', users), ',', ' ') AS users_label
FROM {{demographic_report}} WHERE dimension = 'city'
