-- Each user's active dates in each service and in the whole app.
SELECT DISTINCT * FROM (SELECT unnest([service, 'app']) AS scope, user_id, day FROM {{counted_rows}})
