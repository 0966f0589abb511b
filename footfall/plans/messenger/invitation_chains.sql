-- Chains followed one step at a time, from each user without an inviter.
WITH RECURSIVE joined AS (FROM {{first_contacts}} WHERE user_id <> 0),
invited AS (
    SELECT joined.user_id, joined.source, first(sent.user_id ORDER BY sent.time, sent.user_id) AS inviter_id
    FROM joined
    LEFT JOIN message_actions AS sent ON sent.receiver_id = joined.user_id AND sent.time < start AND sent.user_id <> 0
    GROUP BY ALL
),
chains AS (
    SELECT user_id, inviter_id, user_id AS root_id, 0 AS depth, source AS root_source
    FROM invited
    WHERE inviter_id IS NULL
    UNION ALL
    SELECT invited.user_id, invited.inviter_id, root_id, depth + 1, root_source
    FROM invited JOIN chains ON chains.user_id = invited.inviter_id
)
SELECT * FROM chains
