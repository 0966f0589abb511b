-- Retention of the users who showed each category on their first day.
WITH first_days AS (
    SELECT user_id, age, gender, os, country
    FROM {{banded_rows}} AS banded JOIN {{first_contacts}} AS contacts USING (user_id)
    WHERE CAST(time AS DATE) = reg_date
),
members AS (
    SELECT DISTINCT * FROM first_days UNPIVOT INCLUDE NULLS (category FOR dimension IN (age, gender, os, country))
)
SELECT dimension, category, n_days, count(*) AS eligible_users, count(*) FILTER (is_active) AS retained_users,
       retained_users / eligible_users AS retention
FROM members JOIN {{observed_days}} USING (user_id)
WHERE n_days IN (1, 7, 20)
GROUP BY dimension, category, n_days
