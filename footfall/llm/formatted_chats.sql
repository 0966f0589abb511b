WITH tidy AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), turns AS (
    SELECT *, greatest(turn, 0) // 1024 AS part, sha256(length(role) || ':' || role || ':' || text) AS digest,
        '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS written
    FROM tidy
), histories AS (
    SELECT conv_id, string_agg(digest, '' ORDER BY turn NULLS FIRST, digest) AS history FROM turns GROUP BY 1
), maximal AS (
    SELECT min(conv_id) AS conv_id FROM histories AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM histories AS other WHERE starts_with(other.history, own.history) AND other.history <> own.history
    )
    GROUP BY history
), placed AS (
    SELECT *, sum(length(written)) OVER (PARTITION BY conv_id, part ORDER BY turn NULLS FIRST, digest)
        - length('<|im_end|>' || chr(10)) AS text_end
    FROM turns JOIN maximal USING (conv_id)
)
SELECT conv_id, part, count(*) AS n_turns, string_agg(written, '' ORDER BY text_end) AS text,
    coalesce(
        string_agg((text_end - length(text)) || ':' || text_end, ',' ORDER BY text_end) FILTER (role = 'assistant'), ''
    ) AS trained_spans
FROM placed GROUP BY 1, 2
