-- PageRank after 20 iterations, with the scores of users who write to nobody shared among all.
WITH RECURSIVE links AS (SELECT DISTINCT user_id AS sender, receiver_id AS receiver FROM {{exchanges}}),
users AS (
    SELECT user_id, count(*) FILTER (user_id = receiver) AS senders, count(*) FILTER (user_id = sender) AS receivers,
           count(*) OVER () AS n
    FROM (SELECT *, unnest([sender, receiver]) AS user_id FROM links)
    GROUP BY user_id
),
scores AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM users
    UNION ALL
    SELECT iteration + 1, user_id, senders, receivers, n,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + coalesce(sum(score) FILTER (receivers = 0) OVER (), 0) / n)
    FROM scores
    LEFT JOIN (
        SELECT receiver, sum(score / receivers) AS inflow FROM scores JOIN links ON sender = user_id GROUP BY receiver
    ) ON receiver = user_id
    WHERE iteration < 20
)
SELECT user_id, senders, receivers, score FROM scores WHERE iteration = 20
