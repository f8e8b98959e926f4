-- The outcome and the event of each finished archive upload.
WITH waiting AS (
    SELECT task_id FROM outbox_events o
    WHERE type = 'preprocess-request' AND NOT EXISTS (FROM topic_messages WHERE msg_key = o.outbox_id::VARCHAR)
), answered AS (
    SELECT call_id, training_job_id,
           CASE WHEN NOT EXISTS (FROM training_jobs j WHERE j.training_job_id = c.training_job_id) THEN 'unknown_job'
                WHEN training_job_id NOT IN (FROM waiting)
                 AND call_id = min(call_id) OVER (PARTITION BY training_job_id) THEN 'queued'
                ELSE 'already_queued' END AS outcome
    FROM api_calls c WHERE route = 'archive_complete'
)
SELECT a.*, zip_path, architecture, epochs, batch_size, lr, face_based
FROM answered a LEFT JOIN training_jobs j ON j.training_job_id = if(outcome = 'queued', a.training_job_id, NULL)
