-- The first catalog check that each job's architecture fails.
SELECT training_job_id, architecture,
       CASE WHEN has_config IS NOT TRUE THEN 'no_config'
            WHEN NOT has_model THEN 'no_model'
            WHEN config_name IS DISTINCT FROM architecture THEN 'name_mismatch'
            WHEN NOT supported THEN 'unsupported' ELSE 'ok' END AS verdict,
       if(verdict = 'ok', num_classes, NULL) AS num_classes, if(verdict = 'ok', status, 'FAILED') AS status
FROM training_jobs LEFT JOIN model_catalog USING (architecture)
