-- Views and likes by topic and by whole days since publication.
WITH ages AS (
    SELECT topic, (epoch_us(time) - epoch_us(published_at)) // 86400000000 AS age_days,
           count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
    FROM {{counted_rows}} JOIN feed_posts USING (post_id)
    WHERE action IN ('view', 'like') AND published_at <= time
    GROUP BY ALL
)
SELECT *, sum(views) OVER (PARTITION BY topic ORDER BY age_days) / nullif(sum(views) OVER (PARTITION BY topic), 0)
              AS cumulative_view_share
FROM ages
