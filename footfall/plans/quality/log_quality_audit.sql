-- The rows of each log that meet each rule.
WITH numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY service, user_id, time, source, gender, age, os, country, city, post_id, action, receiver_id
           ) AS delivery
    FROM {{combined_activity}}
),
counts AS (
    SELECT service, count(delivery) AS total_rows,
           count(delivery) FILTER (user_id IS NULL) AS null_user,
           count(delivery) FILTER (user_id = 0) AS zero_user,
           count(delivery) FILTER (time IS NULL) AS null_time,
           count(delivery) FILTER (time < DATE '1970-01-02') AS epoch_time,
           count(delivery) FILTER (time > received_at) AS future_time,
           count(delivery) FILTER (received_at > time + INTERVAL 24 HOURS) AS late,
           count(delivery) FILTER (source IS NULL OR source NOT IN ('ads', 'organic')) AS unknown_source,
           count(delivery) FILTER (gender IS NULL OR gender NOT IN (0, 1)) AS odd_gender,
           count(delivery) FILTER (age IS NULL OR age NOT BETWEEN 1 AND 120) AS odd_age,
           count(delivery) FILTER (coalesce(country, '') = '' OR coalesce(city, '') = '') AS missing_place,
           count(delivery) FILTER (delivery > 1) AS repeated
    FROM unnest(['feed', 'messages']) AS services(service) LEFT JOIN numbered USING (service)
    GROUP BY service
)
SELECT service, rule, failed_rows, total_rows, failed_rows / nullif(total_rows, 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (service, total_rows)) INTO NAME rule VALUE failed_rows)
