-- The newest build record.
SELECT build_id, generated_at, snapshot_date, source_run_date, dbt_test_passed, datasets_dir, dataset_version
FROM (SELECT DISTINCT * FROM releases) ORDER BY generated_at DESC, build_id DESC LIMIT 1
