-- The requested images without a successful result.
WITH objects AS (
    SELECT DISTINCT msg_id, topic, published_at, if(json_valid(msg_value), msg_value, NULL)::JSON AS body
    FROM topic_messages WHERE starts_with(topic, 'input-topic-')
), requests AS (
    SELECT msg_id, topic, published_at, body ->> 'task_id' AS task_id, body ->> 'input_key' AS input_key,
           string_split(input_key, '/')[-1] AS filename
    FROM objects WHERE json_type(body, '$.task_id') = 'VARCHAR' AND json_type(body, '$.input_key') = 'VARCHAR'
), asked AS (
    SELECT topic, task_id, input_key, filename, count(*) AS n_requests, max(published_at) AS last_published_at
    FROM requests GROUP BY ALL
)
SELECT topic, task_id, input_key, n_requests, last_published_at, count(seq) AS n_results,
       if(count(seq) = 0, 'lost', 'failed') AS reason
FROM asked LEFT JOIN inference_results USING (task_id, filename)
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) FILTER (status = 'SUCCESS') = 0
