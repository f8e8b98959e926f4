-- Probabilities and a verdict for each logged output.
WITH whole AS (
    SELECT step_id, logits, list_max(logits) AS top FROM train_steps
    WHERE len(logits) > 0 AND list_count(logits) = len(logits)
), weighted AS (
    SELECT step_id, if(isfinite(top), list_position(logits, top) - 1, 0)::INT AS pred_index,
           if(isfinite(top), [exp(x - top) FOR x IN logits], NULL) AS weights
    FROM whole
)
SELECT step_id, pred_index, if(pred_index = 1, 'FAKE', 'REAL') AS verdict, weights[1] / list_sum(weights) AS p_real,
       weights[2] / list_sum(weights) AS p_fake, list_max(weights) / list_sum(weights) AS p_max
FROM weighted
