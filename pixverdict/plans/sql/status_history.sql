-- The periods for which each task or job held one status.
WITH marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY entity, entity_id ORDER BY update_id) AS changes
    FROM (SELECT DISTINCT update_id, entity, entity_id, status, changed_at FROM status_updates)
), numbered AS (
    SELECT *, count(*) FILTER (changes) OVER (PARTITION BY entity, entity_id ORDER BY update_id) AS period_number
    FROM marked
), periods AS (
    SELECT entity, entity_id, period_number, status, arg_min(changed_at, update_id) AS valid_from,
           count(*) AS n_updates
    FROM numbered GROUP BY 1, 2, 3, 4
)
SELECT entity, entity_id, period_number, status, valid_from, lead(valid_from) OVER life AS valid_to, n_updates,
       coalesce(lag(status) OVER life IN ('COMPLETED', 'FAILED'), false) AS reopened
FROM periods WINDOW life AS (PARTITION BY entity, entity_id ORDER BY period_number)
