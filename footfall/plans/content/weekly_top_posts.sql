-- The 15 posts with the most distinct viewers in each complete week.
WITH reach AS (
    SELECT week AS event_week, post_id, count(DISTINCT user_id) FILTER (action = 'view') AS viewers,
           count(DISTINCT user_id) FILTER (action = 'like') AS likers
    FROM {{counted_rows}}
    WHERE post_id IS NOT NULL AND week < DATE '2024-01-29'
    GROUP BY ALL
)
SELECT event_week, post_id,
       CAST(row_number() OVER (PARTITION BY event_week ORDER BY viewers DESC, post_id) AS INTEGER) AS position,
       viewers, likers, author_id, topic
FROM reach LEFT JOIN feed_posts USING (post_id)
WHERE viewers > 0
QUALIFY position <= 15
