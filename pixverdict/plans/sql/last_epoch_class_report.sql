-- Precision and recall by class in each job's last epoch.
WITH usable AS (
    SELECT training_job_id, epoch, batch, label, list_position(logits, list_max(logits)) - 1 AS prediction,
           ln(list_sum([exp(x - list_max(logits)) FOR x IN logits])) + (list_max(logits) - logits[label + 1]) AS loss
    FROM train_steps
    WHERE len([x FOR x IN logits IF isfinite(x)]) = len(logits) AND label BETWEEN 0 AND len(logits) - 1
), final AS (
    FROM usable SEMI JOIN (SELECT training_job_id, max(epoch) AS epoch FROM train_steps GROUP BY 1)
    USING (training_job_id, epoch)
), classes AS (
    SELECT training_job_id, label AS class_index FROM final UNION SELECT training_job_id, prediction FROM final
), counted AS (
    SELECT training_job_id, class_index::INT AS class_index, epoch, count(*) FILTER (label = class_index) AS n_true,
           count(*) FILTER (prediction = class_index) AS n_predicted,
           count(*) FILTER (label = class_index AND prediction = class_index) AS n_correct
    FROM classes JOIN final USING (training_job_id) GROUP BY 1, 2, 3
)
SELECT *, n_correct / nullif(n_predicted, 0) AS class_precision, n_correct / nullif(n_true, 0) AS class_recall
FROM counted
