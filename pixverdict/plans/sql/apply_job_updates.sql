-- The job table after the update log.
WITH latest AS (
    SELECT entity_id AS training_job_id, arg_max(status, update_id) AS status,
           arg_max(changed_at, update_id) AS changed_at,
           arg_max(metrics, update_id) FILTER (metrics IS NOT NULL) AS metrics,
           arg_max(error_msg, update_id) FILTER (metrics IS NULL AND error_msg <> '') AS error_msg,
           count(DISTINCT update_id) AS n
    FROM status_updates WHERE entity = 'job' GROUP BY 1
)
SELECT training_job_id, coalesce(u.status, j.status) AS status, coalesce(u.metrics, j.metrics).loss AS loss,
       coalesce(u.metrics, j.metrics).accuracy AS accuracy, coalesce(u.metrics, j.metrics).epochs AS metric_epochs,
       coalesce(u.error_msg, j.error_msg) AS error_msg, coalesce(changed_at, updated_at) AS updated_at,
       coalesce(n, 0) AS n_updates
FROM training_jobs j LEFT JOIN latest u USING (training_job_id)
