-- Rows of each month before and after one row per repository and month is kept.
SELECT meta_snapshot_month AS snapshot_month, count(*) AS rows_before,
       count(DISTINCT (meta_owner, meta_repo)) AS rows_after,
       count(*) - count(DISTINCT (meta_owner, meta_repo)) AS rows_removed
FROM staged GROUP BY meta_snapshot_month ORDER BY meta_snapshot_month
