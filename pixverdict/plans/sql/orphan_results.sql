-- The results of no known task.
SELECT seq, if(task_id IS NULL, 'no_task_id', 'unknown_task') AS reason, task_id, model_name, filename, status,
       received_at
FROM inference_results ANTI JOIN scoring_tasks USING (task_id)
