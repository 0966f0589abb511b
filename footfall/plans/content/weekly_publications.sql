-- The posts published in each complete week, and whether the feed shows actions on them.
WITH acted AS (SELECT post_id, CAST(time AS DATE) AS day FROM feed_actions WHERE time < DATE '2024-01-31'),
posts AS (
    SELECT *, CAST(date_trunc('week', published_at) AS DATE) AS publish_week
    FROM feed_posts
    WHERE published_at < DATE '2024-01-29'
)
SELECT publish_week, count(DISTINCT post_id) AS published_posts, count(DISTINCT author_id) AS authors,
       count(DISTINCT post_id) FILTER (day BETWEEN publish_week AND publish_week + 6) AS acted_same_week,
       count(*) FILTER (day IS NULL) AS never_acted
FROM posts LEFT JOIN acted USING (post_id)
GROUP BY publish_week
