-- Distinct users for each of the 16 subsets of four dimensions.
SELECT coalesce(nullif(concat_ws(
           ',',
           CASE WHEN grouping(age) = 0 THEN 'age' END, CASE WHEN grouping(gender) = 0 THEN 'gender' END,
           CASE WHEN grouping(os) = 0 THEN 'os' END, CASE WHEN grouping(country) = 0 THEN 'country' END
       ), ''), 'total') AS dimensions,
       age, gender, os, country, count(DISTINCT user_id) AS users
FROM {{banded_rows}}
GROUP BY CUBE (age, gender, os, country)
HAVING count(*) > 0
