-- The rows of both logs that have a user, with age as a band and gender as a label.
SELECT * REPLACE (
    CASE
        WHEN age < 20 THEN '0-19'
        WHEN age < 25 THEN '20-24'
        WHEN age < 30 THEN '25-29'
        WHEN age < 35 THEN '30-34'
        WHEN age < 40 THEN '35-39'
        ELSE '40+'
    END AS age,
    CASE WHEN gender = 0 THEN 'male' ELSE 'female' END AS gender
)
FROM {{combined_activity}}
WHERE user_id IS NOT NULL
