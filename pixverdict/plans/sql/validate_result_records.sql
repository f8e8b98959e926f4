-- Each problem of each result record.
WITH records AS (
    SELECT *, result.logits AS l, result.probabilities AS p,
           [exp(x - list_max(result.logits)) FOR x IN result.logits] AS weights
    FROM inference_results
), checked AS (
    SELECT seq, task_id, unnest([
        if(task_id IS NULL, 'no_task_id', NULL),
        if(filename IS NULL, 'no_filename', NULL),
        if(status IN ('SUCCESS', 'FAILED'), NULL, 'bad_status'),
        if(status = 'SUCCESS' AND result IS NULL, 'no_result', NULL),
        if(status = 'FAILED' AND coalesce(error_msg, '') = '', 'no_error', NULL),
        CASE WHEN result IS NULL THEN NULL
             WHEN l IS NULL OR p IS NULL OR len(l) = 0 OR len(l) <> len(p)
               OR len([x FOR x IN l || p IF isfinite(x)]) < 2 * len(l)
               OR list_max([abs(p[i] - weights[i] / list_sum(weights)) FOR i IN range(1, len(l) + 1)]) > 0.0001
             THEN 'bad_scores'
             WHEN result.label IS DISTINCT FROM if(list_position(p, list_max(p)) = 2, 'FAKE', 'REAL')
             THEN 'wrong_label' END
    ]) AS problem
    FROM records
)
SELECT seq, problem, task_id FROM checked WHERE problem IS NOT NULL
