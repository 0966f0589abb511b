-- Per service and date, the distinct events before and after the loaded lines are merged into the logs.
WITH offered AS (
    SELECT * EXCLUDE (received_at), false AS landed FROM {{combined_activity}}
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_id, status) REPLACE (
               CASE WHEN service = 'feed' THEN post_id END AS post_id,
               CASE WHEN service = 'feed' THEN action END AS action,
               CASE WHEN service = 'messages' THEN receiver_id END AS receiver_id
           ), true AS landed
    FROM {{load_landing_lines}}
    WHERE status = 'loaded'
),
merged AS (
    SELECT * EXCLUDE (landed), bool_and(landed) AS is_new, count(*) FILTER (landed) AS lines
    FROM offered
    GROUP BY ALL
)
SELECT service, CAST(time AS DATE) AS event_date,
       count(*) FILTER (NOT is_new) AS events_before,
       count(*) FILTER (is_new) AS inserted,
       CAST(sum(lines) - count(*) FILTER (is_new) AS BIGINT) AS skipped,
       count(*) AS events_after
FROM merged
GROUP BY 1, 2
