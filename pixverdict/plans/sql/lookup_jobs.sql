-- The answer to each job and job-status lookup.
SELECT c.call_id, c.route, c.training_job_id, j.training_job_id IS NOT NULL AS found, j.status,
       j.metrics.loss AS loss, j.metrics.accuracy AS accuracy, j.metrics.epochs AS metric_epochs,
       if(c.route = 'get_job', j.run_id, nullif(j.run_id, '')) AS run_id,
       f.tenant_id, f.architecture, f.epochs, f.batch_size, f.lr, f.face_based, f.zip_path, f.result_url,
       f.error_msg, f.created_at, f.updated_at
FROM api_calls c
LEFT JOIN training_jobs j ON j.training_job_id = c.training_job_id
LEFT JOIN training_jobs f ON f.training_job_id = if(c.route = 'get_job', c.training_job_id, NULL)
WHERE c.route IN ('get_job', 'job_status')
