-- A version for each active day whose last row differs from that of the user's previous active day.
WITH days AS (
    SELECT user_id, day, source, os, country, city
    FROM {{counted_rows}}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, day
        ORDER BY time DESC, source DESC NULLS LAST, os DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST
    ) = 1
),
changes AS (
    FROM days
    QUALIFY [source, os, country, city]
        IS DISTINCT FROM lag([source, os, country, city]) OVER (PARTITION BY user_id ORDER BY day)
)
SELECT user_id, CAST(row_number() OVER by_day AS INTEGER) AS version, source, os, country, city,
       day AS valid_from, lead(day) OVER by_day AS valid_to
FROM changes
WINDOW by_day AS (PARTITION BY user_id ORDER BY day)
