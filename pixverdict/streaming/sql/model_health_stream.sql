-- Failures, fakes and late arrivals by model and hour of scoring.
WITH timed AS (
    SELECT *, CASE WHEN isfinite("timestamp") AND "timestamp" BETWEEN 0 AND 1e11
            THEN epoch_ms(round("timestamp" * 1000)::BIGINT) AT TIME ZONE 'UTC' END AS scored_at,
           if(result.probabilities[2] BETWEEN 0 AND 1, result.probabilities[2], NULL) AS p_fake
    FROM inference_results
)
SELECT model_name, time_bucket(INTERVAL 1 HOUR, scored_at) AS hour_start, count(*) AS n_results,
       count(*) FILTER (status = 'FAILED') AS n_failed,
       count(*) FILTER (status = 'SUCCESS' AND result.label = 'FAKE') AS n_fake,
       count(*) FILTER (received_at > scored_at + INTERVAL 1 HOUR) AS n_late,
       avg(p_fake) FILTER (status = 'SUCCESS') AS mean_p_fake
FROM timed WHERE scored_at IS NOT NULL GROUP BY 1, 2
