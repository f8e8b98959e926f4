-- The answer to each task lookup.
SELECT c.call_id, c.task_id, t.task_id IS NOT NULL AS found, t.tenant_id, t.model_id, t.status, t.result_url
FROM api_calls c LEFT JOIN scoring_tasks t ON t.task_id = c.task_id
WHERE c.route = 'get_task'
