-- Every charted figure with its label.
WITH points AS (
    SELECT dimension AS chart, NULL AS series, category AS item, NULL AS n_days,
           CASE WHEN dimension IN ('gender', 'os') THEN share ELSE users END AS value
    FROM {{demographic_report}}
    UNION ALL
    SELECT 'new_users', source, CAST(reg_week AS VARCHAR), NULL, new_users FROM {{weekly_new_users}}
    UNION ALL
    SELECT 'retention', source, strftime(start_date, '%d.%m.%Y'), n_days, rr FROM {{cohort_retention}}
    UNION ALL
    SELECT chart, NULL, CAST(event_week AS VARCHAR), NULL, value
    FROM {{weekly_engagement}} UNPIVOT (value FOR chart IN (actions, posts))
)
SELECT *, CASE
    WHEN chart IN ('gender', 'os', 'retention') THEN printf('%.0f%%', 100 * value)
    WHEN chart IN ('country', 'city') THEN format('{:,}', CAST(value AS BIGINT))
    WHEN chart = 'actions' THEN printf('%.1f', value / 1e6)
    ELSE printf('%.0f', value)
END AS label
FROM points
