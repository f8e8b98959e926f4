-- Usage by tenant, model and day, with subtotals.
WITH used AS (
    SELECT tenant_id, model_id, make_timestamp(epoch_us(received_at))::DATE AS result_date, task_id, r.status,
           result.label AS label
    FROM inference_results r JOIN scoring_tasks USING (task_id)
)
SELECT CASE grouping(tenant_id, model_id, result_date)
            WHEN 0 THEN 'day' WHEN 1 THEN 'model' WHEN 3 THEN 'tenant' ELSE 'all' END AS grain,
       tenant_id, model_id, result_date, count(*) AS n_results, count(*) FILTER (status = 'FAILED') AS n_failed,
       count(*) FILTER (status = 'SUCCESS' AND label = 'FAKE') AS n_fake, count(DISTINCT task_id) AS n_tasks,
       n_fake / nullif(count(*) FILTER (status = 'SUCCESS'), 0) AS fake_share
FROM used GROUP BY ROLLUP (tenant_id, model_id, result_date) HAVING count(*) > 0
