-- Files that staging drops, with the first reason that applies.
, entities AS (
    SELECT path, body, is_object,
           json_extract_string(CASE WHEN is_object THEN body END, '$._meta.entity') AS entity,
           json_extract_string(CASE WHEN is_object THEN body END, '$._meta.fetched_at') AS fetched_text
    FROM parsed
)
SELECT p.path, p.landed_at,
       CASE WHEN NOT e.is_object THEN 'invalid_json'
            WHEN coalesce(e.entity <> 'repository', true) THEN 'not_repository'
            ELSE 'no_fetch_time' END AS reason
FROM parsed p
JOIN (SELECT DISTINCT * FROM entities) e ON e.path = p.path AND e.body = p.body
WHERE NOT e.is_object OR coalesce(e.entity <> 'repository', true)
   OR NOT coalesce(regexp_matches(e.fetched_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$'), false)
   OR try_cast(CASE WHEN regexp_matches(e.fetched_text, '(Z|[+-]\d{2}(:?\d{2})?)$') THEN e.fetched_text ELSE e.fetched_text || 'Z' END AS TIMESTAMPTZ) IS NULL
