-- The hundred oldest events and their topics.
SELECT outbox_id, (row_number() OVER (ORDER BY created_at NULLS LAST, outbox_id))::INT AS position, type,
       CASE type WHEN 'inference-request' THEN 'input-topic-' || model_id
                 WHEN 'preprocess-request' THEN 'preprocess-topic' END AS topic,
       created_at
FROM outbox_events
QUALIFY position <= 100
