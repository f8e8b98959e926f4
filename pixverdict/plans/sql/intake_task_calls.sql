-- Stored and newly registered tasks, with the number of accepted uploads of each.
WITH proposed AS (
    SELECT 'task-' || left(sha256(call_id::VARCHAR), 12) AS new_id, *
    FROM api_calls
    WHERE route = 'create_task' AND tenant_id IS NOT NULL AND model_id IS NOT NULL AND num_image IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY call_id) = 1
), uploads AS (
    SELECT task_id, count(*) AS n FROM api_calls WHERE route = 'upload_complete' AND object_key IS NOT NULL GROUP BY 1
)
SELECT task_id, tenant_id, model_id, num_image, if(n IS NULL, status, 'QUEUED') AS status, result_url,
       created_at, updated_at, coalesce(n, 0) AS n_events
FROM scoring_tasks LEFT JOIN uploads USING (task_id)
UNION ALL
SELECT new_id, tenant_id, model_id, num_image, 'PENDING', '', called_at, called_at, 0
FROM proposed WHERE new_id NOT IN (SELECT task_id FROM scoring_tasks)
