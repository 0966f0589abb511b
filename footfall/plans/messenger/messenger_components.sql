-- The smallest id is handed from neighbour to neighbour until no user learns a smaller one.
WITH RECURSIVE links AS (
    SELECT user_id, receiver_id AS neighbour FROM {{exchanges}}
    UNION
    SELECT receiver_id, user_id FROM {{exchanges}}
),
smallest(user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM links
    UNION ALL
    SELECT neighbour, min(changed.component_id)
    FROM smallest AS changed
    JOIN links ON links.user_id = changed.user_id
    JOIN recurring.smallest AS known ON known.user_id = neighbour
    WHERE changed.component_id < known.component_id
    GROUP BY neighbour
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM smallest
