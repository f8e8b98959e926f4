-- The sliding half hours in which a model ran out of memory at least twice.
WITH placed AS (
    SELECT model_name, task_id,
           time_bucket(INTERVAL 10 MINUTE, received_at) - to_minutes(unnest([0, 10, 20])) AS window_start
    FROM inference_results
    WHERE status = 'FAILED' AND error_stage = 'model' AND regexp_matches(lower(error_msg), 'memory|oom|allocate')
)
SELECT model_name, window_start, window_start + INTERVAL 30 MINUTE AS window_end, count(*) AS n_errors,
       count(DISTINCT task_id) AS n_tasks
FROM placed GROUP BY 1, 2 HAVING count(*) >= 2
