-- The results of each task since its last gap of over 72 hours, unless it has been idle that long by now.
WITH gaps AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY task_id ORDER BY received_at, seq) + INTERVAL 72 HOUR AS anew
    FROM inference_results WHERE task_id IS NOT NULL
), current AS (
    SELECT * FROM gaps
    QUALIFY received_at >= coalesce(max(received_at) FILTER (anew) OVER (PARTITION BY task_id), received_at)
)
SELECT seq, task_id, row_number() OVER (PARTITION BY task_id ORDER BY received_at, seq) AS position, filename, status,
       received_at, count(*) OVER own AS n_results, max(received_at) OVER own + INTERVAL 72 HOUR AS expires_at
FROM current
WINDOW own AS (PARTITION BY task_id)
QUALIFY expires_at >= (SELECT max(received_at) FROM inference_results)
