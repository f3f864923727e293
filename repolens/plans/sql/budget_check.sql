-- Files over their caps and builds over the total size cap.
WITH files AS (SELECT DISTINCT * FROM release_files),
caps(path, max_rows, max_bytes) AS (VALUES
    ('site_kpis.csv', 10, 102400), ('repo_top.csv', 5000, 5242880),
    ('repo_trend_monthly.csv', 100000, 15728640), ('owner_summary.csv', 10000, 2097152),
    ('language_summary.csv', 1000, 1048576), ('topic_summary.csv', 20000, 3145728),
    ('build_meta.json', NULL, 102400))
SELECT build_id, path, 'rows' AS violation, row_count AS value, CAST(max_rows AS BIGINT) AS cap
FROM files JOIN caps USING (path) WHERE row_count > max_rows
UNION ALL
SELECT build_id, path, 'bytes', size_bytes, CAST(max_bytes AS BIGINT) FROM files JOIN caps USING (path) WHERE size_bytes > max_bytes
UNION ALL
SELECT build_id, '*', 'total', CAST(sum(size_bytes) AS BIGINT), 26214400 FROM files GROUP BY build_id HAVING sum(size_bytes) > 26214400
