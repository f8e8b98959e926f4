-- Each task's sessions, which a gap of over three days ends.
WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY task_id ORDER BY received_at, seq) + INTERVAL 72 HOUR
                  AS after_gap
    FROM inference_results WHERE task_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY task_id ORDER BY received_at, seq) AS session FROM marked
)
SELECT task_id, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS n_results,
       count(*) FILTER (status = 'FAILED') AS n_failed
FROM numbered GROUP BY task_id, session
