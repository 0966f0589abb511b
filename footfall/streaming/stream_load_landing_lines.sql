-- The batch load, which the continuous one must equal in the end.
SELECT line_id, service, status, user_id, time FROM {{load_landing_lines}}
