-- The task table after the update log.
WITH latest AS (
    SELECT entity_id AS task_id, arg_max(status, update_id) AS status, arg_max(changed_at, update_id) AS changed_at,
           arg_max(result_url, update_id) FILTER (result_url IS NOT NULL) AS url, count(DISTINCT update_id) AS n
    FROM status_updates WHERE entity = 'task' GROUP BY 1
)
SELECT task_id, tenant_id, coalesce(u.status, t.status) AS status, coalesce(url, result_url) AS result_url,
       coalesce(changed_at, updated_at) AS updated_at, coalesce(n, 0) AS n_updates
FROM scoring_tasks t LEFT JOIN latest u USING (task_id)
