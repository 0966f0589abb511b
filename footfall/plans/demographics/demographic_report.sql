-- The cells summed along each dimension; countries and cities keep their first 15.
WITH cells AS {{demographic_cells}},
sums AS (
    SELECT dimension, category, CAST(sum(users) AS BIGINT) AS users, dimension IN ('country', 'city') AS is_ranked
    FROM cells UNPIVOT INCLUDE NULLS (category FOR dimension IN (gender, age, os, country, city))
    GROUP BY ALL
)
SELECT dimension, category, users, users / (SELECT sum(users) FROM cells) AS share,
       CAST(row_number() OVER (
           PARTITION BY dimension ORDER BY CASE WHEN is_ranked THEN users END DESC, category NULLS LAST
       ) AS INTEGER) AS position
FROM sums
QUALIFY position <= 15 OR NOT is_ranked
