-- The request of each job that a client asked to train.
WITH folders AS (
    SELECT training_job_id, tenant_id, unnest(['real', 'fake']) AS label FROM training_jobs
), prepared AS (
    FROM (SELECT *, 'tenants/' || tenant_id || '/training-jobs/' || training_job_id || '/cropped/' || label || '/'
                        AS folder FROM folders)
    JOIN image_objects ON starts_with(object_key, folder)
), asked AS (
    SELECT training_job_id, 'run-' || left(sha256(training_job_id || '/' || max(call_id)), 32) AS new_run
    FROM api_calls WHERE route = 'start_training' AND training_job_id IS NOT NULL GROUP BY 1
), requests AS (
    SELECT training_job_id, j.tenant_id, architecture, epochs, batch_size, lr,
           count(*) FILTER (label = 'real') AS n_real, count(*) FILTER (label = 'fake') AS n_fake,
           list(object_key ORDER BY label DESC, object_key) AS listed
    FROM prepared JOIN training_jobs j USING (training_job_id) GROUP BY ALL
)
SELECT training_job_id,
       CASE WHEN training_job_id NOT IN (SELECT training_job_id FROM training_jobs) THEN 'unknown_job'
            WHEN listed IS NULL THEN 'no_images' ELSE 'submitted' END AS outcome,
       tenant_id, architecture, epochs, batch_size, lr, n_real, n_fake, listed[1] AS first_key,
       listed[-1] AS last_key, if(listed IS NULL, NULL, new_run) AS run_id
FROM asked LEFT JOIN requests USING (training_job_id)
