-- The least-squares line of log retention on log day, per channel.
WITH rates AS (
    SELECT source, n_days, avg(CAST(is_active AS INTEGER)) AS rate
    FROM {{observed_days}}
    WHERE n_days > 0
    GROUP BY ALL
    HAVING bool_or(is_active)
)
SELECT source, CAST(count(*) AS INTEGER) AS points,
       regr_intercept(ln(rate), ln(n_days)) AS intercept, regr_slope(ln(rate), ln(n_days)) AS slope,
       exp(intercept + slope * ln(30)) AS day_30, exp(intercept + slope * ln(60)) AS day_60,
       exp(intercept + slope * ln(90)) AS day_90
FROM rates
GROUP BY source
HAVING count(*) >= 3
