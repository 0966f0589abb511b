-- Percentiles and concentration, from every week's users sorted by their number of rows.
WITH sorted AS (
    SELECT week, count(*) AS x, row_number() OVER (PARTITION BY week ORDER BY count(*)) AS i,
           count(*) OVER (PARTITION BY week) AS n
    FROM {{counted_rows}}
    WHERE week < DATE '2024-01-29'
    GROUP BY week, user_id
)
SELECT week AS event_week, n AS users, CAST(sum(x) AS BIGINT) AS actions,
       min(x) FILTER (100 * i >= 50 * n) AS p50,
       min(x) FILTER (100 * i >= 90 * n) AS p90,
       min(x) FILTER (100 * i >= 99 * n) AS p99,
       max(x) AS max_actions,
       sum(x) FILTER (i > n - (n + 99) // 100) / sum(x) AS top_percent_share,
       sum((2 * i - n - 1) * x) / (n * sum(x)) AS gini
FROM sorted
GROUP BY week, n
