-- Builds whose CSV set equals the previous build's.
WITH seq AS (
    SELECT build_id, generated_at, lag(build_id) OVER (ORDER BY generated_at, build_id) AS previous_build_id
    FROM (SELECT DISTINCT build_id, generated_at FROM releases)
),
csv AS (SELECT DISTINCT build_id, path, sha256, size_bytes, row_count FROM release_files WHERE content_type = 'text/csv'),
sigs AS (SELECT build_id, list_sort(list(path || '|' || coalesce(sha256, '') || '|' || coalesce(CAST(size_bytes AS VARCHAR), '') || '|' || coalesce(CAST(row_count AS VARCHAR), '-'))) AS sig FROM csv GROUP BY 1)
SELECT s.build_id, s.previous_build_id IS NOT NULL AND coalesce(c.sig, []) = coalesce(p.sig, []) AS is_noop
FROM seq s LEFT JOIN sigs c ON c.build_id = s.build_id LEFT JOIN sigs p ON p.build_id = s.previous_build_id
