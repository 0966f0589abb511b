-- The retention triangle counted afresh in the 21 days before each report date of January.
WITH visits AS (
    SELECT DISTINCT source, user_id, service, day FROM {{counted_rows}} WHERE source IN ('ads', 'organic')
),
windowed AS (
    SELECT *, min(day) OVER (PARTITION BY report_date, source, user_id) AS start_date
    FROM (SELECT *, day + CAST(unnest(range(1, 22)) AS INTEGER) AS report_date FROM visits)
    WHERE report_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
),
counts AS (
    SELECT report_date, source, start_date, day - start_date AS n_days, count(*) AS users FROM windowed GROUP BY ALL
)
SELECT *, users / max(users) FILTER (n_days = 0) OVER (PARTITION BY report_date, source, start_date) AS rr
FROM counts
