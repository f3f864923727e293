-- Freshness of every build at 2026-11-28 12:00 UTC.
SELECT build_id, snapshot_date, source_run_date, generated_at, dbt_test_passed, dataset_version,
       date_diff('hour', date_trunc('hour', generated_at), TIMESTAMP '2026-11-28 12:00:00') AS hours_since_generated,
       DATE '2026-11-28' - snapshot_date AS days_since_snapshot,
       coalesce(dbt_test_passed AND date_diff('hour', date_trunc('hour', generated_at), TIMESTAMP '2026-11-28 12:00:00') <= 48, false) AS is_fresh,
       datasets_dir
FROM (SELECT DISTINCT * FROM releases)
