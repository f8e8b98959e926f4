-- The failed results, and whether the model ran out of memory.
SELECT seq, task_id, model_name, error_stage,
       coalesce(error_stage = 'model' AND regexp_matches(lower(error_msg), 'memory|oom|allocate'), false)
           AS memory_error
FROM inference_results WHERE status = 'FAILED'
