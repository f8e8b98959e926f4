-- Each image's latest result.
SELECT task_id, filename, seq, status, result.label AS label,
       if(result.probabilities[2] BETWEEN 0 AND 1, result.probabilities[2], NULL) AS p_fake, received_at
FROM inference_results
WHERE task_id IS NOT NULL AND filename IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY task_id, filename ORDER BY seq DESC) = 1
