-- The key of each requested upload, and what became of it.
WITH issued AS (
    SELECT call_id, task_id, 'tenants/' || tenant_id || '/tasks/' || task_id || '/input/' || filename AS object_key
    FROM api_calls
    WHERE route = 'upload_url' AND tenant_id IS NOT NULL AND task_id IS NOT NULL AND filename IS NOT NULL
)
SELECT *, object_key IN (SELECT object_key FROM image_objects) AS stored,
       EXISTS (FROM api_calls c WHERE c.route = 'upload_complete' AND c.call_id > i.call_id
                                  AND c.task_id = i.task_id AND c.object_key = i.object_key) AS confirmed
FROM issued i
