-- The updates that still decide a stored value.
WITH updates AS (
    SELECT DISTINCT *, metrics IS NULL AND error_msg <> '' AS sets_error FROM status_updates
)
SELECT update_id, entity, entity_id, status, result_url, metrics IS NOT NULL AS has_metrics, metrics.loss,
       metrics.accuracy, metrics.epochs AS metric_epochs, error_msg, changed_at
FROM updates
WINDOW own AS (PARTITION BY entity, entity_id)
QUALIFY entity NOT IN ('task', 'job') OR update_id IN (
    max(update_id) OVER own,
    max(update_id) FILTER (entity = 'task' AND result_url IS NOT NULL) OVER own,
    max(update_id) FILTER (entity = 'job' AND metrics IS NOT NULL) OVER own,
    max(update_id) FILTER (entity = 'job' AND sets_error) OVER own)
