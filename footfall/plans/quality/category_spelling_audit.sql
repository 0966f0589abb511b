-- Spellings that share their folded form. DuckDB lower-cases letter by letter, which differs from Unicode's
-- default rules only for a dotted capital I and a final sigma.
WITH spellings AS (
    SELECT dimension, spelling, lower(nfc_normalize(trim(spelling, ' '))) AS folded, count(DISTINCT user_id) AS users
    FROM {{combined_activity}} UNPIVOT (spelling FOR dimension IN (source, os, country, city))
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, first(spelling) OVER (PARTITION BY dimension, folded ORDER BY users DESC, spelling) AS preferred
FROM spellings
QUALIFY count(*) OVER (PARTITION BY dimension, folded) > 1
