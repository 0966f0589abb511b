-- The sections of two unbroken reports, and which of three starts should have published each.
SELECT report_date, position, section,
       CASE WHEN report_date = DATE '2024-01-29' THEN 1 WHEN position <= 3 THEN 2 ELSE 3 END AS published_by,
       count(value) AS figures, coalesce(sum(value), 0) AS total
FROM {{report_figures}}
GROUP BY ALL
