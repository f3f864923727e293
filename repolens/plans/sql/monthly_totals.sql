-- Per month totals of the monthly trend.
SELECT snapshot_month, sum(stargazers_count) AS total_stars, sum(forks_count) AS total_forks,
       sum(watchers_count) AS total_watchers, sum(open_issues_count) AS total_open_issues
FROM (SELECT meta_snapshot_month AS snapshot_month, meta_full_name AS repo_full_name, meta_owner AS owner_login, meta_repo AS repo_name,
        CASE WHEN language = '' THEN 'Unknown' ELSE language END AS primary_language, stargazers_count, forks_count, watchers_count, open_issues_count, round_even((0.6 * ln(1 + stargazers_count) + 0.3 * ln(1 + forks_count) + 0.1 * ln(1 + watchers_count)) * 10000, 0) / 10000 AS repo_popularity_score
 FROM (SELECT *, row_number() OVER (PARTITION BY meta_full_name, meta_snapshot_month ORDER BY meta_fetched_at DESC, source_path DESC) AS rn2 FROM history)
 WHERE rn2 = 1) GROUP BY 1 ORDER BY 1
