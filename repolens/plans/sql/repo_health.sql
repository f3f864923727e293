-- Ages, maturity, popularity and freshness per current repository (as of 2027-01-15).
SELECT meta_full_name, meta_owner, meta_repo, owner_login, organization_login, meta_snapshot_month, meta_fetched_at, language, license_name, archived, disabled, fork, stargazers_count, forks_count, watchers_count, subscribers_count, network_count, open_issues_count, created_at, updated_at, pushed_at,
       CAST(DATE '2027-01-15' - CAST(created_at AS DATE) AS INTEGER) AS repo_age_days,
       CAST(DATE '2027-01-15' - CAST(updated_at AS DATE) AS INTEGER) AS days_since_update,
       CAST((DATE '2027-01-15' - CAST(pushed_at AS DATE)) AS INTEGER) AS days_since_push,
       CAST(greatest(0, (license_name <> '')::INT + (homepage <> '')::INT + has_issues::INT + has_discussions::INT + has_wiki::INT + has_pages::INT + allow_forking::INT - 2 * archived::INT - 2 * disabled::INT) AS INTEGER) AS repo_maturity_score,
       round_even((0.6 * ln(1 + stargazers_count) + 0.3 * ln(1 + forks_count) + 0.1 * ln(1 + watchers_count)) * 10000, 0) / 10000 AS repo_popularity_score,
       CASE WHEN pushed_at IS NULL THEN 'unknown' WHEN (DATE '2027-01-15' - CAST(pushed_at AS DATE)) <= 30 THEN 'active' WHEN (DATE '2027-01-15' - CAST(pushed_at AS DATE)) <= 90 THEN 'warm' WHEN (DATE '2027-01-15' - CAST(pushed_at AS DATE)) <= 180 THEN 'stale' ELSE 'cold' END AS freshness_bucket
FROM current_state
