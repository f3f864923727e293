-- Rows breaking the four cross-column mart assertions.
SELECT 'owner_active_le_total' AS assertion, (SELECT count_if(active_repo_count > repo_count) FROM (SELECT CASE WHEN organization_login IS NOT NULL AND organization_login <> '' THEN organization_login ELSE owner_login END AS owner_group, count(*) AS repo_count, sum(stargazers_count) AS total_stars,
           avg(stargazers_count) AS avg_stars, sum(forks_count) AS total_forks,
           sum(watchers_count) AS total_watchers, sum(open_issues_count) AS total_open_issues,
           count_if(archived) AS archived_repo_count,
           count_if(pushed_at IS NOT NULL AND (DATE '2027-01-15' - CAST(pushed_at AS DATE)) <= 30) AS active_repo_count,
           count(DISTINCT CASE WHEN language = '' THEN 'Unknown' ELSE language END) AS language_count, max(meta_fetched_at) AS snapshot_at
    FROM current_state
    GROUP BY 1)) AS violations
UNION ALL SELECT 'language_archived_le_total', (SELECT count_if(archived_repo_count > repo_count) FROM (SELECT CASE WHEN language = '' THEN 'Unknown' ELSE language END AS language, count(*) AS repo_count, sum(stargazers_count) AS total_stars,
           avg(stargazers_count) AS avg_stars,
           CAST(list_sort(list(stargazers_count))[CAST(floor(count(*) / 2) AS BIGINT) + 1] AS DOUBLE) AS median_stars,
           sum(forks_count) AS total_forks, avg(forks_count) AS avg_forks,
           sum(watchers_count) AS total_watchers, sum(open_issues_count) AS total_open_issues,
           count_if(archived) AS archived_repo_count,
           count_if(pushed_at IS NOT NULL AND (DATE '2027-01-15' - CAST(pushed_at AS DATE)) > 90) AS stale_repo_count,
           max(meta_fetched_at) AS snapshot_at
    FROM current_state
    GROUP BY 1))
UNION ALL SELECT 'health_maturity_ge_0', (SELECT count_if(repo_maturity_score < 0) FROM (SELECT meta_full_name, meta_owner, meta_repo, owner_login, organization_login, meta_snapshot_month, meta_fetched_at, language, license_name, archived, disabled, fork, stargazers_count, forks_count, watchers_count, subscribers_count, network_count, open_issues_count, created_at, updated_at, pushed_at,
           CAST(DATE '2027-01-15' - CAST(created_at AS DATE) AS INTEGER) AS repo_age_days,
           CAST(DATE '2027-01-15' - CAST(updated_at AS DATE) AS INTEGER) AS days_since_update,
           CAST((DATE '2027-01-15' - CAST(pushed_at AS DATE)) AS INTEGER) AS days_since_push,
           CAST(greatest(0, (license_name <> '')::INT + (homepage <> '')::INT + has_issues::INT + has_discussions::INT + has_wiki::INT + has_pages::INT + allow_forking::INT - 2 * archived::INT - 2 * disabled::INT) AS INTEGER) AS repo_maturity_score,
           round_even((0.6 * ln(1 + stargazers_count) + 0.3 * ln(1 + forks_count) + 0.1 * ln(1 + watchers_count)) * 10000, 0) / 10000 AS repo_popularity_score,
           CASE WHEN pushed_at IS NULL THEN 'unknown' WHEN (DATE '2027-01-15' - CAST(pushed_at AS DATE)) <= 30 THEN 'active' WHEN (DATE '2027-01-15' - CAST(pushed_at AS DATE)) <= 90 THEN 'warm' WHEN (DATE '2027-01-15' - CAST(pushed_at AS DATE)) <= 180 THEN 'stale' ELSE 'cold' END AS freshness_bucket
    FROM current_state))
UNION ALL SELECT 'ranking_rank_ge_1', (SELECT count_if(popularity_rank IS NULL OR popularity_rank < 1) FROM (SELECT CAST(row_number() OVER (ORDER BY repo_popularity_score DESC, stargazers_count DESC, meta_full_name COLLATE "C" ASC) AS INTEGER) AS popularity_rank,
           meta_full_name, meta_owner, meta_repo, meta_fetched_at, CASE WHEN language = '' THEN 'Unknown' ELSE language END AS language, archived, fork, stargazers_count, forks_count, watchers_count,
           CAST((DATE '2027-01-15' - CAST(pushed_at AS DATE)) AS INTEGER) AS days_since_push, repo_popularity_score
    FROM (SELECT *, round_even((0.6 * ln(1 + stargazers_count) + 0.3 * ln(1 + forks_count) + 0.1 * ln(1 + watchers_count)) * 10000, 0) / 10000 AS repo_popularity_score FROM current_state)))
