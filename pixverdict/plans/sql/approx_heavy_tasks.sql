-- The tasks with at least half a percent of the results.
SELECT task_id, count(*) AS n_results, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM inference_results WHERE task_id IS NOT NULL GROUP BY 1
QUALIFY n_results * 200 >= n_total
