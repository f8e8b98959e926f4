-- Objects and bytes by tenant and kind.
SELECT if(regexp_matches(object_key, '^tenants/[^/]*/'), split_part(object_key, '/', 2), NULL) AS tenant_id,
       CASE WHEN regexp_matches(object_key, '^tenants/[^/]*/tasks/[^/]*/input/') THEN 'task_input'
            WHEN regexp_matches(object_key, '^tenants/[^/]*/training-jobs/[^/]*/input/') THEN 'archive'
            WHEN regexp_matches(object_key, '^tenants/[^/]*/training-jobs/[^/]*/tmp/') THEN 'staged'
            WHEN regexp_matches(object_key, '^tenants/[^/]*/training-jobs/[^/]*/cropped/') THEN 'prepared'
            ELSE 'other' END AS kind,
       count(*) AS n_objects, sum(octet_length(content))::BIGINT AS n_bytes,
       max(octet_length(content)) AS max_bytes, max(modified_at) AS last_modified_at
FROM (FROM image_objects UNION ALL FROM zip_archives) GROUP BY 1, 2
