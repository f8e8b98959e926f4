-- The events that have a topic and are not published yet.
SELECT * FROM outbox_events o
WHERE type IN ('inference-request', 'preprocess-request')
  AND NOT EXISTS (FROM topic_messages WHERE msg_key = o.outbox_id::VARCHAR)
