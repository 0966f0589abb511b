-- The segments counted afresh for each report date.
WITH reports AS (SELECT DATE '2023-11-02' + CAST(n AS INTEGER) AS report_date FROM range(91) AS days(n)),
visits AS (SELECT DISTINCT user_id, service, day FROM {{counted_rows}} WHERE user_id <> 0),
users AS (
    SELECT report_date, user_id, bool_or(service = 'feed') AS reads, bool_or(service = 'messages') AS writes
    FROM reports LEFT JOIN visits ON day < report_date
    GROUP BY ALL
)
SELECT report_date, count(*) FILTER (reads AND writes) AS both_services, count(*) FILTER (NOT writes) AS only_feed,
       count(*) FILTER (NOT reads) AS only_messages, count(user_id) AS all_users
FROM users
GROUP BY report_date
