-- Every figure of the reports for 29 and 31 January. The two dates have the same complete weeks.
WITH reports AS (SELECT unnest([DATE '2024-01-29', DATE '2024-01-31']) AS report_date),
undated AS (
    SELECT 2 AS position, dimension AS series, category AS item, 'users' AS measure, users AS value
    FROM {{demographic_report}}
    UNION ALL
    SELECT 3, source, CAST(reg_week AS VARCHAR), 'new_users', new_users FROM {{weekly_new_users}}
    UNION ALL
    SELECT 6, NULL, CAST(event_week AS VARCHAR), measure, value
    FROM {{weekly_engagement}} UNPIVOT (value FOR measure IN (actions, posts))
),
figures AS (
    SELECT unnest((SELECT list(report_date) FROM reports)) AS report_date, * FROM undated
    UNION ALL
    SELECT report_date, 1, NULL, NULL, measure, value
    FROM {{audience_backfill}} UNPIVOT (value FOR measure IN (both_services, only_feed, only_messages, all_users))
    UNION ALL
    SELECT report_date, CASE source WHEN 'ads' THEN 4 ELSE 5 END, source, CAST(start_date AS VARCHAR), 'd' || n_days, rr
    FROM {{retention_backfill}}
),
sections AS (
    SELECT report_date, unnest([1, 2, 3, 4, 5, 6]) AS position,
           unnest(['audience_summary', 'demographic_report', 'weekly_new_users',
                   'retention_matrix', 'retention_matrix', 'weekly_engagement']) AS section
    FROM reports
)
-- A section without figures has one row with a null value.
SELECT * FROM sections LEFT JOIN figures USING (report_date, position)
