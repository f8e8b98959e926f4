-- The entries of the completed tasks' manifests.
SELECT task_id, row_number() OVER (PARTITION BY task_id ORDER BY seq) AS position,
       'results/' || task_id || '/result.json' AS manifest_key, t.num_image, filename, r.status,
       result.label AS label, error_msg
FROM inference_results r JOIN scoring_tasks t USING (task_id)
QUALIFY count(*) OVER (PARTITION BY task_id) >= t.num_image
