-- The 15 countries with the greatest sums of cells.
SELECT category AS country, users, replace(format('{:,}', users), ',', ' ') AS users_label
FROM {{demographic_report}} WHERE dimension = 'country'
