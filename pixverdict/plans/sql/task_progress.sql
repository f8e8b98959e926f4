-- Each task's result counts and status.
SELECT task_id, tenant_id, t.num_image, count(seq) AS n_results, count(*) FILTER (r.status = 'SUCCESS') AS n_success,
       count(*) FILTER (r.status = 'FAILED') AS n_failed,
       count(*) FILTER (r.status = 'SUCCESS' AND result.label = 'FAKE') AS n_fake,
       CASE WHEN n_results = 0 THEN t.status WHEN n_results >= t.num_image THEN 'COMPLETED' ELSE 'RUNNING' END
           AS status,
       if(n_results > 0 AND n_results >= t.num_image, 'scores/results/' || task_id || '/result.json', t.result_url)
           AS result_url
FROM scoring_tasks t LEFT JOIN inference_results r USING (task_id)
GROUP BY task_id, tenant_id, t.num_image, t.status, t.result_url
