-- Distinct users counted afresh in the 1, 7 and 30 dates that end on each date.
WITH calendar AS (
    SELECT DATE '2023-11-01' + CAST(n AS INTEGER) AS event_date, unnest(['feed', 'messages', 'app']) AS scope
    FROM range(91) AS days(n)
)
SELECT event_date, calendar.scope, count(DISTINCT user_id) FILTER (day = event_date) AS dau,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS wau, count(DISTINCT user_id) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM calendar LEFT JOIN {{scoped_days}} AS active
    ON active.scope = calendar.scope AND day BETWEEN event_date - 29 AND event_date
GROUP BY event_date, calendar.scope
