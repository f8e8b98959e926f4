-- Each tenant's ten images with the highest fake probability.
WITH images AS (
    SELECT tenant_id, task_id, filename, seq, result.probabilities[2] AS p_fake
    FROM inference_results r JOIN scoring_tasks USING (task_id)
    WHERE r.status = 'SUCCESS' AND filename IS NOT NULL AND p_fake BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY task_id, filename ORDER BY p_fake DESC, seq) = 1
)
SELECT tenant_id, (row_number() OVER (PARTITION BY tenant_id ORDER BY p_fake DESC, seq))::INT AS position,
       task_id, filename, seq, p_fake
FROM images QUALIFY position <= 10
