-- Actions per complete week.
SELECT * EXCLUDE (posts) FROM {{weekly_engagement}}
