-- Requests published, answered and waiting, by topic and hour.
WITH objects AS (
    SELECT DISTINCT msg_id, topic, published_at, if(json_valid(msg_value), msg_value, NULL)::JSON AS body
    FROM topic_messages WHERE starts_with(topic, 'input-topic-')
), requests AS (
    SELECT msg_id, topic, published_at, body ->> 'task_id' AS task_id, body ->> 'input_key' AS input_key,
           string_split(input_key, '/')[-1] AS filename
    FROM objects WHERE json_type(body, '$.task_id') = 'VARCHAR' AND json_type(body, '$.input_key') = 'VARCHAR'
), answered AS (
    SELECT topic, published_at,
           (SELECT min(received_at) FROM inference_results r
            WHERE r.task_id = q.task_id AND r.filename = q.filename AND received_at >= published_at) AS answered_at
    FROM requests q
), steps AS (
    SELECT topic, published_at AS moment, true AS published, NULL::BIGINT AS wait_us FROM answered
    UNION ALL
    SELECT topic, answered_at, false, epoch_us(answered_at) - epoch_us(published_at)
    FROM answered WHERE answered_at IS NOT NULL
), hours AS (
    SELECT topic, time_bucket(INTERVAL 1 HOUR, moment) AS hour_start, count(*) FILTER (published) AS n_published,
           count(wait_us) AS n_answered, max(wait_us) AS max_wait_us
    FROM steps GROUP BY 1, 2
)
SELECT topic, hour_start, n_published, n_answered,
       (sum(n_published - n_answered) OVER (PARTITION BY topic ORDER BY hour_start))::BIGINT AS backlog, max_wait_us
FROM hours
