-- The active share of each channel's daily sign-ups.
SELECT source, reg_date, n_days, count(*) AS cohort_users, count(*) FILTER (is_active) AS active_users,
       active_users / cohort_users AS retention
FROM {{observed_days}}
GROUP BY source, reg_date, n_days
