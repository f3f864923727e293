-- What each landing month adds to and replaces in the history loaded before it.
, batches AS (
    SELECT CAST(row_number() OVER (ORDER BY landed_month) AS INTEGER) AS version, landed_month
    FROM (SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS landed_month FROM snapshot_files)
),
kept AS (
    SELECT b.version, s.meta_snapshot_month, s.meta_owner, s.meta_repo, s.source_path
    FROM batches b JOIN staged s ON date_trunc('month', s.landed_at) <= b.landed_month
    QUALIFY row_number() OVER (PARTITION BY b.version, meta_snapshot_month, meta_owner, meta_repo
                               ORDER BY meta_fetched_at DESC, source_path DESC) = 1
)
SELECT b.version, b.landed_month, count(k.version) - count(o.version) AS rows_added,
       count(CASE WHEN o.source_path <> k.source_path THEN 1 END) AS rows_replaced, count(k.version) AS row_count
FROM batches b LEFT JOIN kept k ON k.version = b.version
LEFT JOIN kept o ON o.version = k.version - 1 AND o.meta_snapshot_month = k.meta_snapshot_month
                AND o.meta_owner = k.meta_owner AND o.meta_repo = k.meta_repo
GROUP BY b.version, b.landed_month ORDER BY b.version
