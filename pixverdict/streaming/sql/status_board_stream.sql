-- Tasks and jobs by tenant and current status.
WITH stored AS (
    SELECT 'task' AS entity, task_id AS entity_id, tenant_id, status FROM scoring_tasks
    UNION ALL
    SELECT 'job', training_job_id, tenant_id, status FROM training_jobs
), latest AS (
    SELECT entity, entity_id, arg_max(status, update_id) AS new_status FROM status_updates GROUP BY 1, 2
)
SELECT entity, tenant_id, coalesce(new_status, status) AS status, count(*) AS n_entities
FROM stored LEFT JOIN latest USING (entity, entity_id) GROUP BY 1, 2, 3
