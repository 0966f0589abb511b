-- Each on-time row counted in the four hour-long windows that hold it.
SELECT service, quarter - INTERVAL 15 MINUTES * back AS window_start,
       count(DISTINCT user_id) AS users, count(*) AS actions
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, time) AS quarter, unnest(range(4)) AS back FROM {{on_time_rows}})
GROUP BY ALL
