-- The status changes that each result causes.
WITH numbered AS (
    SELECT task_id, seq, received_at, t.num_image, created_at,
           row_number() OVER (PARTITION BY task_id ORDER BY seq) AS result_number
    FROM inference_results JOIN scoring_tasks t USING (task_id)
)
SELECT seq, 'RUNNING' AS new_status, task_id, result_number, received_at AS changed_at, NULL::VARCHAR AS result_url
FROM numbered WHERE result_number = 1
UNION ALL
SELECT seq, 'COMPLETED', task_id, result_number, received_at, 'scores/results/' || task_id || '/result.json'
FROM numbered WHERE result_number >= num_image
