-- Each cohort's distinct users in the feed plus those in the messenger, by days since its start.
WITH windowed AS (
    SELECT *, min(day) OVER (PARTITION BY source, user_id) AS start_date
    FROM {{counted_rows}}
    WHERE source IN ('ads', 'organic') AND day >= DATE '2024-01-10'
),
counts AS (
    SELECT source, start_date, day - start_date AS n_days, count(DISTINCT (service, user_id)) AS users
    FROM windowed
    GROUP BY ALL
)
SELECT *, max(users) FILTER (n_days = 0) OVER (PARTITION BY source, start_date) AS first_cohort,
       users / first_cohort AS rr
FROM counts
