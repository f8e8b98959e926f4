-- The skip gate by each image's latest detection.
WITH listed AS (
    SELECT detection_id, height, width, unnest(range(len(boxes)))::INT AS box_index, unnest(boxes) AS b
    FROM face_boxes
), chosen AS (
    SELECT detection_id, box_index,
           least(greatest(trunc(b.x1), 0), width)::INT AS x1, least(greatest(trunc(b.y1), 0), height)::INT AS y1,
           least(greatest(trunc(b.x2), 0), width)::INT AS x2, least(greatest(trunc(b.y2), 0), height)::INT AS y2
    FROM listed WHERE isfinite(b.x1) AND isfinite(b.y1) AND isfinite(b.x2) AND isfinite(b.y2)
    QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY (b.x2 - b.x1) * (b.y2 - b.y1) DESC, box_index) = 1
), decided AS (
    SELECT *, CASE WHEN box_index IS NULL THEN 'no_face' WHEN x2 > x1 AND y2 > y1 THEN 'crop' ELSE 'empty_crop' END
                  AS outcome
    FROM face_boxes LEFT JOIN chosen USING (detection_id)
), latest AS (
    SELECT training_job_id, arg_max(outcome, detection_id) AS outcome FROM decided GROUP BY training_job_id, filename
)
SELECT training_job_id, count(outcome) AS n_total, count(*) FILTER (outcome = 'no_face') AS n_no_face,
       count(*) FILTER (outcome = 'empty_crop') AS n_empty_crop,
       (n_no_face + n_empty_crop) / nullif(n_total, 0) AS skip_ratio, coalesce(skip_ratio < 0.5, true) AS passed
FROM training_jobs LEFT JOIN latest USING (training_job_id)
WHERE face_based GROUP BY 1
