-- Headline KPIs beside the freshness of the current build.
, kpis AS (SELECT CAST(max(meta_fetched_at) AS DATE) AS snapshot_date, max(meta_fetched_at) AS generated_at,
           count(*) AS repo_count, count(DISTINCT CASE WHEN organization_login IS NOT NULL AND organization_login <> '' THEN organization_login ELSE owner_login END) AS owner_count,
           count(DISTINCT CASE WHEN language = '' THEN 'Unknown' ELSE language END) AS language_count,
           (SELECT count(DISTINCT topic) FROM (SELECT meta_full_name, unnest(CASE WHEN len(topics) = 0 THEN ['no_topic'] ELSE topics END) AS topic, meta_fetched_at, archived, stargazers_count, forks_count, watchers_count FROM current_state)) AS topic_count,
           coalesce(sum(stargazers_count), 0) AS total_stars, coalesce(sum(forks_count), 0) AS total_forks,
           count_if(pushed_at IS NOT NULL AND (DATE '2027-01-15' - CAST(pushed_at AS DATE)) <= 30) AS active_repo_count,
           count_if(archived) AS archived_repo_count
    FROM current_state),
cur AS (SELECT build_id FROM (SELECT DISTINCT * FROM releases) ORDER BY generated_at DESC, build_id DESC LIMIT 1),
fresh AS (SELECT build_id, snapshot_date, source_run_date, generated_at, dbt_test_passed, dataset_version,
           date_diff('hour', date_trunc('hour', generated_at), TIMESTAMP '2026-11-28 12:00:00') AS hours_since_generated,
           DATE '2026-11-28' - snapshot_date AS days_since_snapshot,
           coalesce(dbt_test_passed AND date_diff('hour', date_trunc('hour', generated_at), TIMESTAMP '2026-11-28 12:00:00') <= 48, false) AS is_fresh,
           datasets_dir
    FROM (SELECT DISTINCT * FROM releases))
SELECT k.snapshot_date, k.repo_count, k.owner_count, k.language_count, k.topic_count, k.total_stars,
       k.total_forks, k.active_repo_count, k.archived_repo_count,
       f.build_id, f.hours_since_generated, f.is_fresh
FROM kpis k LEFT JOIN (SELECT * FROM fresh WHERE build_id IN (SELECT build_id FROM cur)) f ON true
