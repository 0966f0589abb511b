-- Each category's actions in the last two complete weeks, ranked by how much they changed.
WITH compared AS (
    SELECT service, source, age, gender, os, country, city, time >= DATE '2024-01-22' AS is_current
    FROM {{banded_rows}}
    WHERE time >= DATE '2024-01-15' AND time < DATE '2024-01-29'
),
categories AS (
    SELECT dimension, category, count(*) FILTER (NOT is_current) AS previous_actions,
           count(*) FILTER (is_current) AS current_actions, current_actions - previous_actions AS change
    FROM compared UNPIVOT INCLUDE NULLS (category FOR dimension IN (service, source, age, gender, os, country, city))
    GROUP BY dimension, category
)
SELECT *, change / nullif(sum(change) OVER (PARTITION BY dimension), 0) AS contribution,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY abs(change) DESC, category NULLS LAST) AS INTEGER)
           AS position
FROM categories
