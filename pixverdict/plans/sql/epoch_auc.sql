-- The area under the ROC curve, from the rank sum of the fake samples.
WITH scored AS (
    SELECT training_job_id, epoch, label, logits[2] - logits[1] AS score FROM train_steps
    WHERE label IN (0, 1) AND len(logits) >= 2 AND len([x FOR x IN logits IF isfinite(x)]) = len(logits)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY training_job_id, epoch ORDER BY score)
              + (count(*) OVER (PARTITION BY training_job_id, epoch, score) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT training_job_id, epoch, count(*) FILTER (label = 0) AS n_real, count(*) FILTER (label = 1) AS n_fake,
       (sum(mid_rank) FILTER (label = 1) - n_fake * (n_fake + 1) / 2) / nullif(n_real * n_fake, 0) AS auc
FROM ranked GROUP BY 1, 2
