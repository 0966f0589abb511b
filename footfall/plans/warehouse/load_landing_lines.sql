-- Each collector line with its status and, if it is loaded, its fields of the right JSON type.
WITH objects AS (
    SELECT line_id, service,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM landing_lines
),
fields AS (
    SELECT line_id, name,
           CASE WHEN json_type(doc, name) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> name AS BIGINT) END AS number,
           CASE WHEN json_type(doc, name) = 'VARCHAR' THEN doc ->> name END AS text
    FROM (
        SELECT *, unnest(['user_id', 'time', 'source', 'gender', 'age', 'os', 'country', 'city',
                          'post_id', 'action', 'receiver_id']) AS name
        FROM objects
    )
),
typed AS (
    SELECT line_id, map(list(name ORDER BY name), list(number ORDER BY name)) AS numbers,
           map(list(name ORDER BY name), list(text ORDER BY name)) AS texts
    FROM fields
    GROUP BY line_id
),
checked AS (
    SELECT *, try_strptime(texts['time'], '%Y-%m-%d %H:%M:%S') AS time,
           CASE
               WHEN service IS NULL OR service NOT IN ('feed', 'messages') THEN 'bad_service'
               WHEN doc IS NULL THEN 'bad_json'
               WHEN numbers['user_id'] IS NULL THEN 'bad_user'
               WHEN time IS NULL OR year(time) < 1 OR strftime(time, '%Y-%m-%d %H:%M:%S') <> texts['time']
                   THEN 'bad_time'
               ELSE 'loaded'
           END AS status
    FROM objects JOIN typed USING (line_id)
)
SELECT line_id, service, status, numbers['user_id'] AS user_id, time, texts['source'] AS source,
       TRY_CAST(numbers['gender'] AS INTEGER) AS gender, TRY_CAST(numbers['age'] AS INTEGER) AS age,
       texts['os'] AS os, texts['country'] AS country, texts['city'] AS city,
       numbers['post_id'] AS post_id, texts['action'] AS action, numbers['receiver_id'] AS receiver_id
FROM checked
WHERE status = 'loaded'
UNION ALL BY NAME
SELECT line_id, service, status FROM checked WHERE status <> 'loaded'
