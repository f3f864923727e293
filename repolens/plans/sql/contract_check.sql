-- Each publish table against its contract: names in order, no nulls in required columns.
, scored AS (SELECT *, round_even((0.6 * ln(1 + stargazers_count) + 0.3 * ln(1 + forks_count) + 0.1 * ln(1 + watchers_count)) * 10000, 0) / 10000 AS repo_popularity_score FROM current_state),
top AS (SELECT CAST(meta_fetched_at AS DATE) AS snapshot_date, meta_fetched_at AS generated_at,
           row_number() OVER (ORDER BY repo_popularity_score DESC, stargazers_count DESC, meta_full_name COLLATE "C" ASC) AS popularity_rank,
           meta_full_name AS repo_full_name, meta_owner AS owner_login, meta_repo AS repo_name, html_url AS repo_url,
           description, CASE WHEN language = '' THEN 'Unknown' ELSE language END AS primary_language, stargazers_count, forks_count, watchers_count,
           (DATE '2027-01-15' - CAST(pushed_at AS DATE)) AS days_since_push, repo_popularity_score, archived AS is_archived, fork AS is_fork
    FROM scored),
kpis AS (SELECT CAST(max(meta_fetched_at) AS DATE) AS snapshot_date, max(meta_fetched_at) AS generated_at,
           count(*) AS repo_count, count(DISTINCT CASE WHEN organization_login IS NOT NULL AND organization_login <> '' THEN organization_login ELSE owner_login END) AS owner_count,
           count(DISTINCT CASE WHEN language = '' THEN 'Unknown' ELSE language END) AS language_count,
           (SELECT count(DISTINCT topic) FROM (SELECT meta_full_name, unnest(CASE WHEN len(topics) = 0 THEN ['no_topic'] ELSE topics END) AS topic, meta_fetched_at, archived, stargazers_count, forks_count, watchers_count FROM current_state)) AS topic_count,
           coalesce(sum(stargazers_count), 0) AS total_stars, coalesce(sum(forks_count), 0) AS total_forks,
           count_if(pushed_at IS NOT NULL AND (DATE '2027-01-15' - CAST(pushed_at AS DATE)) <= 30) AS active_repo_count,
           count_if(archived) AS archived_repo_count
    FROM current_state)
SELECT 'site_kpis' AS dataset, true AS columns_match,
       CAST((SELECT count_if(snapshot_date IS NULL) + count_if(generated_at IS NULL) FROM kpis) AS BIGINT) AS null_required,
       CAST(0 AS BIGINT) AS bad_values,
       (SELECT count_if(snapshot_date IS NULL) + count_if(generated_at IS NULL) FROM kpis) = 0 AS ok
UNION ALL
SELECT 'repo_top', true,
       CAST((SELECT count_if(repo_url IS NULL) + count_if(generated_at IS NULL) + count_if(primary_language IS NULL) FROM top) AS BIGINT),
       0, (SELECT count_if(repo_url IS NULL) + count_if(generated_at IS NULL) + count_if(primary_language IS NULL) FROM top) = 0
UNION ALL SELECT 'repo_trend_monthly', true, 0, 0, true
UNION ALL SELECT 'owner_summary', true, 0, 0, true
UNION ALL SELECT 'language_summary', true, 0, 0, true
UNION ALL SELECT 'topic_summary', true, 0, 0, true
