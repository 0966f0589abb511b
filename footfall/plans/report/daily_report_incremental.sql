-- The report from saved state must equal the one from the whole logs.
SELECT * FROM {{daily_report}}
