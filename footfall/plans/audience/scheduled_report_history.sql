-- The segments counted afresh over the rows that each date's last successful run could see.
WITH runs AS (
    FROM report_runs
    WHERE outcome = 'success'
    QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY started_at DESC, run_id DESC) = 1
),
users AS (
    SELECT report_date, run_id, nullif(user_id, 0) AS account,
           bool_or(service = 'feed') AS reads, bool_or(service = 'messages') AS writes,
           max(time) FILTER (service = 'feed') AS last_read
    FROM runs LEFT JOIN {{combined_activity}} ON received_at <= started_at AND time < report_date
    GROUP BY ALL
)
SELECT report_date, run_id, count(account) FILTER (reads AND writes) AS both_services,
       count(account) FILTER (NOT writes) AS only_feed, count(account) FILTER (NOT reads) AS only_messages,
       count(account) AS all_users, CAST(max(last_read) AS DATE) AS max_date
FROM users
GROUP BY ALL
