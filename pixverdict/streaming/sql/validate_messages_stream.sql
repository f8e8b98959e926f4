-- The verdict on each distinct message.
WITH required(kind, position, field, expected) AS (
    VALUES ('inference', 1, 'task_id', 'text'), ('inference', 2, 'input_key', 'text'),
           ('inference', 3, 'num_image', 'int'),
           ('preprocess', 1, 'training_job_id', 'text'), ('preprocess', 2, 'zip_path', 'text'),
           ('preprocess', 3, 'architecture', 'text'), ('preprocess', 4, 'epochs', 'int'),
           ('preprocess', 5, 'batch_size', 'int'), ('preprocess', 6, 'lr', 'number'),
           ('train', 1, 'training_job_id', 'text'), ('train', 2, 'architecture', 'text'), ('train', 3, 'epochs', 'int'),
           ('train', 4, 'batch_size', 'int'), ('train', 5, 'lr', 'number'), ('train', 6, 'real_keys', 'texts'),
           ('train', 7, 'fake_keys', 'texts')
), messages AS (
    SELECT DISTINCT msg_id,
           CASE WHEN starts_with(topic, 'input-topic-') THEN 'inference'
                WHEN topic = 'preprocess-topic' THEN 'preprocess'
                WHEN topic = 'train-topic' THEN 'train' ELSE 'other' END AS kind,
           if(json_valid(msg_value), msg_value, NULL)::JSON AS body
    FROM topic_messages
), fields AS (
    SELECT *, body ->> field AS value, json_type(body -> field) AS found,
           CASE expected
               WHEN 'text' THEN found = 'VARCHAR'
               WHEN 'int' THEN found IN ('BIGINT', 'UBIGINT') AND try_cast(value AS INT) IS NOT NULL
               WHEN 'number' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               ELSE found = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(body -> field, '$[*]'))
           END IS TRUE AS fits
    FROM messages LEFT JOIN required USING (kind)
)
SELECT msg_id, kind,
       CASE WHEN kind = 'other' THEN 'unknown_topic'
            WHEN any_value(json_type(body)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN bool_and(fits) THEN 'ok' ELSE 'incomplete' END AS verdict,
       if(verdict = 'incomplete', arg_min(field, position) FILTER (NOT fits), NULL) AS missing_field,
       any_value(value) FILTER (position = 1 AND fits) AS entity_id
FROM fields GROUP BY msg_id, kind
