-- The message of each event of known type.
SELECT outbox_id::VARCHAR AS msg_key,
       if(type = 'inference-request', 'input-topic-' || model_id, 'preprocess-topic') AS topic, payload AS msg_value
FROM outbox_events WHERE type IN ('inference-request', 'preprocess-request')
