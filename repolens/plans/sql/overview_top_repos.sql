-- The 15 best-ranked repositories.
, scored AS (SELECT *, round_even((0.6 * ln(1 + stargazers_count) + 0.3 * ln(1 + forks_count) + 0.1 * ln(1 + watchers_count)) * 10000, 0) / 10000 AS repo_popularity_score FROM current_state)
SELECT popularity_rank, repo_full_name, primary_language, stargazers_count, forks_count, watchers_count, repo_popularity_score
FROM (SELECT CAST(meta_fetched_at AS DATE) AS snapshot_date, meta_fetched_at AS generated_at,
       row_number() OVER (ORDER BY repo_popularity_score DESC, stargazers_count DESC, meta_full_name COLLATE "C" ASC) AS popularity_rank,
       meta_full_name AS repo_full_name, meta_owner AS owner_login, meta_repo AS repo_name, html_url AS repo_url,
       description, CASE WHEN language = '' THEN 'Unknown' ELSE language END AS primary_language, stargazers_count, forks_count, watchers_count,
       (DATE '2027-01-15' - CAST(pushed_at AS DATE)) AS days_since_push, repo_popularity_score, archived AS is_archived, fork AS is_fork
FROM scored) WHERE popularity_rank <= 15 ORDER BY popularity_rank
