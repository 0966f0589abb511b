-- Each distinct step with the step before it, and the last step of each session with its end.
WITH steps AS (
    SELECT DISTINCT user_id, time,
           CASE WHEN service = 'messages' THEN 'message' WHEN action IN ('view', 'like') THEN action ELSE 'other' END
               AS step
    FROM {{counted_rows}}
),
linked AS (
    SELECT step,
           CASE WHEN time - lag(time) OVER in_order <= INTERVAL 30 MINUTES THEN lag(step) OVER in_order ELSE 'start' END
               AS previous,
           coalesce(lead(time) OVER in_order - time > INTERVAL 30 MINUTES, true) AS is_last
    FROM steps
    WINDOW in_order AS (PARTITION BY user_id ORDER BY time, list_position(['view', 'like', 'other', 'message'], step))
)
SELECT from_step, to_step, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_step) AS share
FROM (SELECT previous AS from_step, step AS to_step FROM linked UNION ALL SELECT step, 'end' FROM linked WHERE is_last)
GROUP BY from_step, to_step
