-- The results that a task had at each lookup.
SELECT call_id, c.task_id, count(seq) AS n_results, max(received_at) AS last_result_at,
       CASE WHEN n_results = 0 THEN 'WAITING' WHEN n_results >= t.num_image THEN 'COMPLETED' ELSE 'RUNNING' END
           AS progress
FROM api_calls c JOIN scoring_tasks t ON t.task_id = c.task_id
LEFT JOIN inference_results r ON r.task_id = c.task_id AND received_at <= called_at
WHERE route = 'get_task' GROUP BY call_id, c.task_id, t.num_image
