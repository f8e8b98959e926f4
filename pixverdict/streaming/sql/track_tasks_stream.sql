-- Each task's state when its count starts anew after a gap of over three days.
WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY task_id ORDER BY received_at, seq) + INTERVAL 72 HOUR
                  AS after_gap
    FROM inference_results WHERE task_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY task_id ORDER BY received_at, seq) AS session FROM marked
), runs AS (
    SELECT task_id, session, count(*) AS n, max(received_at) AS ended_at FROM numbered GROUP BY 1, 2
)
SELECT task_id, count(*) AS n_runs, arg_max(n, session) AS last_count,
       if(last_count >= num_image, 'COMPLETED', 'RUNNING') AS status,
       arg_max(n, session) FILTER (n >= num_image) AS manifest_size,
       if(manifest_size IS NULL, t.result_url, 'scores/results/' || task_id || '/result.json') AS result_url,
       max(ended_at) AS updated_at
FROM runs JOIN scoring_tasks t USING (task_id) GROUP BY task_id, num_image, t.result_url
