-- Each channel's users by any, first and last touch, and by equal shares.
WITH touches AS (
    SELECT DISTINCT user_id, source,
           first(source) OVER (PARTITION BY user_id ORDER BY time, source) AS first_source,
           first(source) OVER (PARTITION BY user_id ORDER BY time DESC, source DESC) AS last_source,
           count(DISTINCT source) OVER (PARTITION BY user_id) AS sources
    FROM {{counted_rows}}
    WHERE source IS NOT NULL
)
SELECT source, count(*) AS any_touch, count(*) FILTER (source = first_source) AS first_touch,
       count(*) FILTER (source = last_source) AS last_touch, sum(1 / sources) AS linear_credit
FROM touches
GROUP BY source
