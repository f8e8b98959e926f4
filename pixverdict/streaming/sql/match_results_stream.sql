-- Each request's first result within ten minutes.
WITH objects AS (
    SELECT DISTINCT msg_id, topic, published_at, if(json_valid(msg_value), msg_value, NULL)::JSON AS body
    FROM topic_messages WHERE starts_with(topic, 'input-topic-')
), requests AS (
    SELECT msg_id, topic, published_at, body ->> 'task_id' AS task_id, body ->> 'input_key' AS input_key,
           string_split(input_key, '/')[-1] AS filename
    FROM objects WHERE json_type(body, '$.task_id') = 'VARCHAR' AND json_type(body, '$.input_key') = 'VARCHAR'
)
SELECT msg_id, q.task_id, q.filename, seq AS result_seq, status,
       epoch_us(received_at) - epoch_us(published_at) AS latency_us, seq IS NULL AS timed_out
FROM requests q LEFT JOIN inference_results r
  ON r.task_id = q.task_id AND r.filename = q.filename
 AND received_at BETWEEN published_at AND published_at + INTERVAL 600 SECOND
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at, seq) = 1
