-- What a consumer of the result topic must read.
SELECT seq, 'inference-result-topic' AS topic, task_id AS msg_key, 8 AS n_fields, filename, status,
       result.label AS label, num_image, error_msg, len(result.logits)::INT AS n_logits,
       if(result.probabilities[2] BETWEEN 0 AND 1, result.probabilities[2], NULL) AS p_fake,
       CASE WHEN isfinite("timestamp") AND "timestamp" BETWEEN 0 AND 1e11
            THEN epoch_ms(round("timestamp" * 1000)::BIGINT) AT TIME ZONE 'UTC' END AS event_time
FROM inference_results
WHERE task_id IS NOT NULL
