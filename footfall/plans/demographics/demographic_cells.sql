-- Distinct users per combination of the five dimensions.
SELECT age, gender, os, country, city, count(DISTINCT user_id) AS users FROM {{banded_rows}} GROUP BY ALL
