-- The messages between two different accounts before the report date.
SELECT user_id, receiver_id, time
FROM message_actions
WHERE time < DATE '2024-01-31' AND user_id <> 0 AND receiver_id <> 0 AND user_id <> receiver_id
