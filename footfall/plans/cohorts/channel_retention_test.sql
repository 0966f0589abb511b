-- A pooled two-proportion z-test for each of the days 1 to 20.
WITH counts AS (
    SELECT n_days,
           count(*) FILTER (source = 'ads') AS ads_users,
           count(*) FILTER (source = 'ads' AND is_active) AS ads_retained,
           count(*) FILTER (source = 'organic') AS organic_users,
           count(*) FILTER (source = 'organic' AND is_active) AS organic_retained,
           (ads_retained + organic_retained) / (ads_users + organic_users) AS pooled
    FROM range(1, 21) AS days(n_days) LEFT JOIN {{observed_days}} USING (n_days)
    GROUP BY n_days
)
SELECT * EXCLUDE (pooled),
       CASE WHEN ads_users > 0 AND organic_users > 0 AND pooled NOT IN (0, 1) THEN
           (ads_retained / ads_users - organic_retained / organic_users)
               / sqrt(pooled * (1 - pooled) * (1 / ads_users + 1 / organic_users))
       END AS z_score,
       coalesce(abs(z_score) > 1.96, false) AS significant
FROM counts
