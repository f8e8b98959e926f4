-- The outcome and the event of each finished upload.
SELECT c.call_id,
       CASE WHEN c.task_id IS NULL OR c.object_key IS NULL THEN 'bad_call'
            WHEN t.task_id IS NULL THEN 'unknown_task' ELSE 'queued' END AS outcome,
       if(t.task_id IS NULL, NULL, 'inference-request') AS type, t.model_id, t.task_id,
       if(t.task_id IS NULL, NULL, c.object_key) AS input_key, t.num_image
FROM api_calls c LEFT JOIN scoring_tasks t ON t.task_id = if(c.object_key IS NULL, NULL, c.task_id)
WHERE c.route = 'upload_complete'
