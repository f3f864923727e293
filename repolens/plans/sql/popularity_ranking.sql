-- Global rank by rounded score desc, stars desc, name asc.
, scored AS (SELECT *, round_even((0.6 * ln(1 + stargazers_count) + 0.3 * ln(1 + forks_count) + 0.1 * ln(1 + watchers_count)) * 10000, 0) / 10000 AS repo_popularity_score FROM current_state)
SELECT CAST(row_number() OVER (ORDER BY repo_popularity_score DESC, stargazers_count DESC, meta_full_name COLLATE "C" ASC) AS INTEGER) AS popularity_rank,
       meta_full_name, meta_owner, meta_repo, meta_fetched_at, CASE WHEN language = '' THEN 'Unknown' ELSE language END AS language, archived, fork, stargazers_count, forks_count, watchers_count,
       CAST((DATE '2027-01-15' - CAST(pushed_at AS DATE)) AS INTEGER) AS days_since_push, repo_popularity_score
FROM scored
