-- Every figure of the report with three channels, 60 days of retention, lists of 25 and five age bands.
WITH cells AS (
    SELECT CASE
               WHEN age < 18 THEN '0-17' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
               WHEN age < 50 THEN '35-49' ELSE '50+'
           END AS age,
           CASE WHEN gender = 0 THEN 'male' ELSE 'female' END AS gender,
           os, country, city, count(DISTINCT user_id) AS users
    FROM {{combined_activity}}
    WHERE user_id IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
),
breakdowns AS (
    SELECT dimension, category, sum(users) AS total
    FROM cells UNPIVOT INCLUDE NULLS (category FOR dimension IN (gender, age, os, country, city))
    GROUP BY 1, 2
    QUALIFY dimension NOT IN ('country', 'city')
        OR row_number() OVER (PARTITION BY dimension ORDER BY total DESC, category NULLS LAST) <= 25
),
cohorts AS (
    SELECT source, start_date, day - start_date AS n_days, count(DISTINCT (service, user_id)) AS users
    FROM (
        SELECT *, min(day) OVER (PARTITION BY source, user_id) AS start_date
        FROM {{counted_rows}}
        WHERE source IN ('organic', 'referral', 'ads') AND day >= DATE '2023-12-01'
    )
    GROUP BY ALL
)
SELECT * REPLACE (CASE position WHEN 6 THEN 7 ELSE position END AS position)
FROM {{daily_report}}
WHERE position IN (1, 3, 6)
UNION ALL
SELECT DATE '2024-01-31', 2, 'demographic_report', dimension, category, 'users', total FROM breakdowns
UNION ALL
SELECT DATE '2024-01-31', 3 + list_position(['organic', 'referral', 'ads'], source), 'retention_matrix', source,
       CAST(start_date AS VARCHAR), 'd' || n_days,
       users / first_value(users) OVER (PARTITION BY source, start_date ORDER BY n_days)
FROM cohorts
