-- Stored and newly registered jobs, after their archive calls.
WITH proposed AS (
    SELECT 'training-' || left(sha256(call_id::VARCHAR), 12) AS new_id, *
    FROM api_calls
    WHERE route = 'create_job' AND tenant_id IS NOT NULL AND architecture IS NOT NULL AND epochs IS NOT NULL
      AND batch_size IS NOT NULL AND lr IS NOT NULL AND face_based IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY call_id) = 1
), effective AS (
    SELECT training_job_id, route, call_id, called_at FROM api_calls WHERE route = 'archive_url'
    UNION ALL
    SELECT training_job_id, route, min(call_id), arg_min(called_at, call_id)
    FROM api_calls
    WHERE route = 'archive_complete'
      AND training_job_id NOT IN (SELECT task_id FROM outbox_events WHERE type = 'preprocess-request')
    GROUP BY 1, 2
), effects AS (
    SELECT training_job_id, min(call_id) FILTER (route = 'archive_url') AS attached,
           min(call_id) FILTER (route = 'archive_complete') AS queued, arg_max(called_at, call_id) AS changed_at
    FROM effective GROUP BY 1
), stored AS (
    SELECT *, 'tenants/' || tenant_id || '/training-jobs/' || training_job_id || '/input/upload.zip' AS own_path
    FROM training_jobs LEFT JOIN effects USING (training_job_id)
)
SELECT training_job_id, tenant_id, if(queued IS NULL, status, 'QUEUED') AS status, architecture, epochs, batch_size,
       lr, face_based, if(attached IS NULL, stored.zip_path, own_path) AS zip_path,
       coalesce(changed_at, updated_at) AS updated_at, queued IS NOT NULL AS enqueued,
       CASE WHEN attached < queued THEN own_path WHEN queued IS NOT NULL THEN stored.zip_path END AS event_zip_path
FROM stored
UNION ALL
SELECT new_id, tenant_id, 'PENDING', architecture, epochs, batch_size, lr, face_based, '', called_at, false, NULL
FROM proposed WHERE new_id NOT IN (SELECT training_job_id FROM training_jobs)
