-- The keys that are not where their owner would put them.
WITH keys AS (
    SELECT object_key,
           if(regexp_matches(object_key, '^tenants/[^/]*/(tasks|training-jobs)/[^/]*/'),
              string_split(object_key, '/'), NULL) AS parts
    FROM (SELECT object_key FROM image_objects UNION SELECT object_key FROM zip_archives)
), owners AS (
    SELECT 'tasks' AS folder, task_id AS id, tenant_id, status FROM scoring_tasks
    UNION ALL
    SELECT 'training-jobs', training_job_id, tenant_id, status FROM training_jobs
)
SELECT object_key,
       CASE WHEN parts IS NULL THEN 'outside_layout'
            WHEN id IS NULL THEN 'unknown_owner'
            WHEN parts[2] <> tenant_id THEN 'foreign_tenant'
            WHEN folder = 'training-jobs' AND parts[5] = 'tmp' AND len(parts) > 5 AND status <> 'RUNNING'
            THEN 'left_staged' END AS problem,
       parts[4] AS owner_id, parts[2] AS key_tenant, tenant_id AS owner_tenant
FROM keys LEFT JOIN owners ON folder = parts[3] AND id = parts[4]
WHERE problem IS NOT NULL
