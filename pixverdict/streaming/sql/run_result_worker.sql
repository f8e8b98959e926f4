-- Per UTC day, what the result lists gained and what was freed of them after 72 idle hours.
WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY task_id ORDER BY received_at, seq) + INTERVAL 72 HOUR
                  AS after_gap
    FROM inference_results WHERE task_id IS NOT NULL
), listed AS (
    SELECT task_id, seq, received_at,
           count(*) FILTER (after_gap) OVER (PARTITION BY task_id ORDER BY received_at, seq) AS list
    FROM marked
), numbered AS (
    SELECT task_id, list, received_at, row_number() OVER (PARTITION BY task_id, list ORDER BY received_at, seq) AS number,
           num_image IS NOT NULL AND number = greatest(num_image, 1) AS completes
    FROM listed LEFT JOIN scoring_tasks USING (task_id)
), events AS (
    SELECT epoch_us(received_at) AS time_us, 1 AS received, completes::INT AS completed, 0 AS freed, 0 AS lost,
           (number = 1)::INT AS lists
    FROM numbered
    UNION ALL
    SELECT epoch_us(max(received_at) + INTERVAL 72 HOUR), 0, 0, count(*), if(bool_or(completes), 0, count(*)), -1
    FROM numbered GROUP BY task_id, list
    HAVING max(received_at) + INTERVAL 72 HOUR < (SELECT max(received_at) FROM inference_results)
)
SELECT make_timestamp(time_us)::DATE AS state_date, sum(received)::BIGINT AS n_received,
       sum(completed)::BIGINT AS n_completed, sum(freed)::BIGINT AS n_freed, sum(lost)::BIGINT AS n_lost,
       (sum(sum(lists)) OVER (ORDER BY state_date))::BIGINT AS n_live_tasks,
       (sum(sum(received - freed)) OVER (ORDER BY state_date))::BIGINT AS n_held
FROM events GROUP BY state_date
