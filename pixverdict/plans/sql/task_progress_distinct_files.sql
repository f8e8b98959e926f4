-- Each task's progress by the first result for each file.
WITH marked AS (
    SELECT task_id, status, row_number() OVER (PARTITION BY task_id, filename ORDER BY seq) = 1 AS kept
    FROM inference_results
)
SELECT task_id, count(*) AS n_results, count(*) FILTER (kept) AS n_files,
       count(*) FILTER (kept AND r.status = 'FAILED') AS n_failed,
       if(n_files >= num_image, 'COMPLETED', 'RUNNING') AS status,
       n_results >= num_image AND n_files < num_image AS completed_early
FROM marked r JOIN scoring_tasks USING (task_id) GROUP BY task_id, num_image
