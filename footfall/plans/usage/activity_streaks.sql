-- Streaks found by pairing the active days that have no active eve with those that have no active morrow.
WITH days AS (SELECT DISTINCT user_id, day FROM {{counted_rows}}),
starts AS (FROM days EXCEPT SELECT user_id, day + 1 FROM days),
ends AS (FROM days EXCEPT SELECT user_id, day - 1 FROM days),
runs AS (
    SELECT starts.user_id, starts.day AS first_day, ends.day AS last_day, ends.day - starts.day + 1 AS length,
           starts.day - lag(ends.day) OVER (PARTITION BY starts.user_id ORDER BY starts.day) - 1 AS days_away
    FROM starts ASOF JOIN ends ON starts.user_id = ends.user_id AND starts.day <= ends.day
)
SELECT user_id, CAST(sum(length) AS BIGINT) AS active_days, count(*) AS streaks, max(length) AS longest_streak,
       first(first_day ORDER BY length DESC, first_day) AS longest_start,
       coalesce(max(length) FILTER (last_day = DATE '2024-01-30'), 0) AS current_streak,
       coalesce(max(days_away), 0) AS longest_break
FROM runs
GROUP BY user_id
