-- The unfinished tasks that have been idle for over three days.
WITH counted AS (
    SELECT task_id, tenant_id, t.status, count(seq) AS n_results, greatest(t.num_image, 1) - n_results AS n_missing,
           greatest(created_at, updated_at, max(received_at)) AS last_activity
    FROM scoring_tasks t LEFT JOIN inference_results USING (task_id)
    GROUP BY task_id, tenant_id, t.status, t.num_image, created_at, updated_at
)
SELECT * FROM counted
WHERE status <> 'COMPLETED' AND n_missing > 0
  AND last_activity + INTERVAL 72 HOUR < (SELECT max(received_at) FROM inference_results)
