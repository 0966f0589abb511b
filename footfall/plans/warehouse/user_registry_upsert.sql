-- Each user's first contact and latest profile, from all rows at once.
WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS places,
           row_number() OVER (
               PARTITION BY user_id
               ORDER BY time, source NULLS FIRST, gender NULLS FIRST, age NULLS FIRST,
                        os NULLS FIRST, country NULLS FIRST, city NULLS FIRST
           ) AS place
    FROM {{combined_activity}}
    WHERE user_id IS NOT NULL AND time IS NOT NULL
)
SELECT user_id, earliest.time AS first_time, earliest.source AS first_source,
       latest.time AS last_time, latest.gender, latest.age, latest.os, latest.country, latest.city
FROM (FROM numbered WHERE place = 1) AS earliest
JOIN (FROM numbered WHERE place = places) AS latest USING (user_id)
