-- The cropped images of each job and label.
WITH folders AS (
    SELECT training_job_id, tenant_id,
           'tenants/' || tenant_id || '/training-jobs/' || training_job_id || '/cropped/' AS folder
    FROM training_jobs
), cropped AS (
    SELECT training_job_id, tenant_id, content, substr(object_key, length(folder) + 1) AS rest
    FROM folders JOIN image_objects ON starts_with(object_key, folder)
)
SELECT training_job_id, split_part(rest, '/', 1) AS label, tenant_id, count(*) AS n_images,
       sum(octet_length(content))::BIGINT AS n_bytes,
       min(sha256(content)) AS min_sha256, max(sha256(content)) AS max_sha256
FROM cropped WHERE regexp_full_match(rest, '(?s)[^/]+/.+') GROUP BY 1, 2, 3
