-- Every figure of the report for 31 January.
SELECT * FROM {{report_figures}} WHERE report_date = DATE '2024-01-31' AND value IS NOT NULL
