-- Per month, the 10 repositories whose stars grew most since their previous snapshot month.
, trend AS (SELECT * FROM (SELECT meta_snapshot_month AS snapshot_month, meta_full_name AS repo_full_name, meta_owner AS owner_login, meta_repo AS repo_name,
            CASE WHEN language = '' THEN 'Unknown' ELSE language END AS primary_language, stargazers_count, forks_count, watchers_count, open_issues_count, round_even((0.6 * ln(1 + stargazers_count) + 0.3 * ln(1 + forks_count) + 0.1 * ln(1 + watchers_count)) * 10000, 0) / 10000 AS repo_popularity_score
     FROM (SELECT *, row_number() OVER (PARTITION BY meta_full_name, meta_snapshot_month ORDER BY meta_fetched_at DESC, source_path DESC) AS rn2 FROM history)
     WHERE rn2 = 1)),
growth AS (
    SELECT snapshot_month, repo_full_name, stargazers_count,
           lag(snapshot_month) OVER (PARTITION BY repo_full_name ORDER BY snapshot_month) AS previous_month,
           stargazers_count - lag(stargazers_count) OVER (PARTITION BY repo_full_name ORDER BY snapshot_month) AS star_growth
    FROM trend
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_month ORDER BY star_growth DESC, repo_full_name COLLATE "C") AS growth_rank
    FROM growth WHERE star_growth IS NOT NULL
)
SELECT snapshot_month, CAST(growth_rank AS INTEGER) AS growth_rank, repo_full_name, previous_month, stargazers_count, star_growth
FROM ranked WHERE growth_rank <= 10 ORDER BY snapshot_month, growth_rank
