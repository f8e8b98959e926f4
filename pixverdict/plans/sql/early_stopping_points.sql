-- Where three epochs in a row without improvement would have ended each run.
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
), decided AS (
    SELECT *, coalesce(min(loss) OVER earlier - loss > 1e-9, true) AS improves FROM measured
    WINDOW earlier AS (PARTITION BY training_job_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), streaks AS (
    SELECT *, NOT (improves OR lag(improves, 1) OVER run OR lag(improves, 2) OVER run) AS third_idle FROM decided
    WINDOW run AS (PARTITION BY training_job_id ORDER BY epoch)
), stopped AS (
    SELECT *, min(epoch) FILTER (third_idle) OVER (PARTITION BY training_job_id) AS stop_epoch FROM streaks
)
SELECT training_job_id, count(*) AS n_epochs, stop_epoch,
       max(epoch) FILTER (improves AND (stop_epoch IS NULL OR epoch < stop_epoch)) AS best_epoch,
       arg_max(loss, epoch) FILTER (improves AND (stop_epoch IS NULL OR epoch < stop_epoch)) AS best_loss,
       count(*) FILTER (epoch > stop_epoch) AS epochs_saved
FROM stopped GROUP BY training_job_id, stop_epoch
