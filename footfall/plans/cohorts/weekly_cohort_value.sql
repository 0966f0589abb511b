-- Active users and actions of each channel's weekly sign-ups, by whole weeks since.
WITH members AS (SELECT *, count(*) OVER (PARTITION BY source, cohort_week) AS cohort_users FROM {{first_contacts}})
SELECT members.source, cohort_week, (week - cohort_week) // 7 AS n_weeks, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention, count(*) AS actions,
       sum(count(*)) OVER (PARTITION BY members.source, cohort_week ORDER BY week) / cohort_users
           AS cumulative_actions_per_user
FROM members JOIN {{counted_rows}} USING (user_id)
WHERE week < DATE '2024-01-29'
GROUP BY members.source, cohort_week, week, cohort_users
