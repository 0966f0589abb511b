-- What other users did with each author's posts, and whether they also wrote to the author.
WITH contacts AS (
    SELECT author_id, user_id, count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
           count(DISTINCT post_id) FILTER (action = 'view') AS posts_viewed
    FROM {{counted_rows}} JOIN feed_posts USING (post_id)
    WHERE user_id <> author_id
    GROUP BY ALL
),
letters AS (SELECT DISTINCT receiver_id AS author_id, user_id, true AS wrote FROM {{counted_rows}}),
authors AS (SELECT author_id, count(*) AS posts FROM feed_posts WHERE author_id IS NOT NULL GROUP BY author_id)
SELECT author_id, posts, CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes,
       count(*) FILTER (posts_viewed >= 1) AS readers, count(*) FILTER (posts_viewed >= 2) AS loyal_readers,
       count(*) FILTER (posts_viewed >= 1 AND wrote) AS messaging_readers
FROM authors LEFT JOIN contacts USING (author_id) LEFT JOIN letters USING (author_id, user_id)
GROUP BY author_id, posts
