-- The object that each finished upload names.
WITH uploads AS (
    SELECT call_id, object_key, string_split(object_key, '/')[-1] AS filename FROM api_calls
    WHERE route = 'upload_complete' AND object_key IS NOT NULL
)
SELECT call_id, object_key, filename,
       coalesce(nullif(regexp_extract(filename, '(?s)^\.*[^.].*(\.[^.]*)$', 1), ''), '.bin') AS extension,
       content IS NOT NULL AS found, octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM uploads LEFT JOIN image_objects USING (object_key)
