-- The 15 cities with the most distinct users in each country.
WITH residents AS (FROM {{combined_activity}} WHERE user_id IS NOT NULL),
cities AS (SELECT country, city, count(DISTINCT user_id) AS users FROM residents GROUP BY ALL),
countries AS (SELECT country, count(DISTINCT user_id) AS everyone FROM residents GROUP BY ALL)
SELECT cities.country, city, users, users / everyone AS share,
       CAST(row_number() OVER (PARTITION BY cities.country ORDER BY users DESC, city NULLS LAST) AS INTEGER) AS position
FROM cities JOIN countries ON cities.country IS NOT DISTINCT FROM countries.country
QUALIFY position <= 15
