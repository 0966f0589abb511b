-- Each row of the complete weeks under the first of four kinds that applies to it.
WITH kinds AS (
    SELECT week,
           CASE
               WHEN row_number() OVER (
                   PARTITION BY service, user_id, time, source, gender, age, os, country, city,
                                post_id, action, receiver_id
               ) > 1 THEN 'repeated'
               WHEN user_id = 0 THEN 'lost_id'
               WHEN user_id IN (SELECT user_id FROM {{automated_accounts}}) THEN 'automated'
               ELSE 'genuine'
           END AS kind
    FROM {{counted_rows}}
    WHERE week < DATE '2024-01-29'
)
SELECT week AS event_week, count(*) AS actions, count(*) FILTER (kind = 'repeated') AS repeated,
       count(*) FILTER (kind = 'lost_id') AS lost_id, count(*) FILTER (kind = 'automated') AS automated,
       count(*) FILTER (kind = 'genuine') AS genuine, genuine / actions AS genuine_share
FROM kinds
GROUP BY week
