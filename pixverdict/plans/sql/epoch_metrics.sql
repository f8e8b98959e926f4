-- Loss and accuracy of each logged epoch.
WITH usable AS (
    SELECT training_job_id, epoch, batch, label, list_position(logits, list_max(logits)) - 1 AS prediction,
           ln(list_sum([exp(x - list_max(logits)) FOR x IN logits])) + (list_max(logits) - logits[label + 1]) AS loss
    FROM train_steps
    WHERE len([x FOR x IN logits IF isfinite(x)]) = len(logits) AND label BETWEEN 0 AND len(logits) - 1
), batches AS (
    SELECT training_job_id, epoch, count(*) AS n, count(*) FILTER (prediction = label) AS n_correct, avg(loss) AS loss
    FROM usable GROUP BY training_job_id, epoch, batch
), measured AS (
    SELECT training_job_id, epoch, sum(n)::BIGINT AS n, count(*) AS n_batches, avg(loss) AS loss,
           sum(n_correct) / sum(n) AS accuracy
    FROM batches GROUP BY 1, 2
), logged AS (
    SELECT training_job_id, epoch, count(*) AS n_steps FROM train_steps GROUP BY ALL
)
SELECT training_job_id, epoch, coalesce(n, 0) AS n_samples, n_steps - coalesce(n, 0) AS n_unusable,
       coalesce(n_batches, 0) AS n_batches, coalesce(loss, 0) AS loss, coalesce(accuracy, 0) AS accuracy
FROM logged LEFT JOIN measured USING (training_job_id, epoch)
