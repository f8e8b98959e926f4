-- The times of each task's first and completing result.
WITH numbered AS (
    SELECT task_id, seq, received_at, t.num_image, created_at,
           row_number() OVER (PARTITION BY task_id ORDER BY seq) AS result_number
    FROM inference_results JOIN scoring_tasks t USING (task_id)
)
SELECT task_id, max(received_at) FILTER (result_number = 1) AS first_result_at,
       max(received_at) FILTER (result_number = greatest(num_image, 1)) AS completed_at,
       epoch_us(first_result_at) - epoch_us(created_at) AS wait_us,
       epoch_us(completed_at) - epoch_us(created_at) AS total_us,
       count(*) FILTER (result_number > greatest(num_image, 1)) AS n_surplus
FROM numbered GROUP BY task_id, created_at
