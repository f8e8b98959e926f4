-- One row per key that a train request lists.
WITH objects AS (
    SELECT DISTINCT msg_id, if(json_valid(msg_value), msg_value, NULL)::JSON AS body
    FROM topic_messages WHERE topic = 'train-topic'
), requests AS (
    SELECT msg_id, body ->> 'training_job_id' AS training_job_id,
           (body ->> '$.real_keys[*]') || (body ->> '$.fake_keys[*]') AS listed,
           json_array_length(body, '$.real_keys') AS n_real
    FROM objects
    WHERE json_type(body, '$.training_job_id') = 'VARCHAR'
      AND json_type(body, '$.real_keys') = 'ARRAY' AND json_type(body, '$.fake_keys') = 'ARRAY'
      AND list_has_all(['VARCHAR', 'NULL'], json_type(body, '$.real_keys[*]') || json_type(body, '$.fake_keys[*]'))
), entries AS (
    SELECT *, unnest(range(len(listed))) AS position, unnest(listed) AS object_key FROM requests
)
SELECT msg_id, position, training_job_id, object_key, if(position < n_real, 'real', 'fake') AS label,
       (position >= n_real)::BIGINT AS class_index
FROM entries
