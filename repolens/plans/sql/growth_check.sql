-- Sharp growth of each CSV against the previous build.
WITH seq AS (
    SELECT build_id, generated_at, lag(build_id) OVER (ORDER BY generated_at, build_id) AS previous_build_id
    FROM (SELECT DISTINCT build_id, generated_at FROM releases)
),
csv AS (SELECT DISTINCT build_id, path, sha256, size_bytes, row_count FROM release_files WHERE content_type = 'text/csv')
SELECT s.build_id, s.previous_build_id, n.path,
       coalesce(o.size_bytes > 0 AND n.size_bytes > 2 * o.size_bytes AND n.size_bytes - o.size_bytes > 262144, false) AS size_fail,
       coalesce(n.row_count IS NOT NULL AND o.row_count IS NOT NULL AND o.row_count > 0 AND n.row_count > 2 * o.row_count AND n.row_count - o.row_count > 1000, false) AS rows_fail,
       coalesce(o.size_bytes > 0 AND n.size_bytes > 2 * o.size_bytes AND n.size_bytes - o.size_bytes > 262144, false)
         OR coalesce(n.row_count IS NOT NULL AND o.row_count IS NOT NULL AND o.row_count > 0 AND n.row_count > 2 * o.row_count AND n.row_count - o.row_count > 1000, false) AS fails
FROM seq s JOIN csv n ON n.build_id = s.build_id JOIN csv o ON o.build_id = s.previous_build_id AND o.path = n.path
