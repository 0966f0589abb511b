-- The batch triangle, which the live one must equal in the end.
SELECT * EXCLUDE (first_cohort) FROM {{cohort_retention}}
