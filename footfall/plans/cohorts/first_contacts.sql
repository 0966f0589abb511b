-- Each user's earliest row: its time, day and week, and its channel.
SELECT user_id, source, time AS start, day AS reg_date, week AS cohort_week
FROM {{counted_rows}}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS FIRST) = 1
