-- Each job's objects below its real and fake folders.
WITH folders AS (
    SELECT training_job_id, tenant_id, unnest(['real', 'fake']) AS label FROM training_jobs
), prepared AS (
    FROM (SELECT *, 'tenants/' || tenant_id || '/training-jobs/' || training_job_id || '/cropped/' || label || '/'
                        AS folder FROM folders)
    JOIN image_objects ON starts_with(object_key, folder)
)
SELECT training_job_id, object_key, tenant_id, label, string_split(object_key, '/')[-1] AS filename,
       octet_length(content) AS n_bytes
FROM prepared
