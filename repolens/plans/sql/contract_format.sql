-- repo_top cells as CSV text.
, scored AS (SELECT *, round_even((0.6 * ln(1 + stargazers_count) + 0.3 * ln(1 + forks_count) + 0.1 * ln(1 + watchers_count)) * 10000, 0) / 10000 AS repo_popularity_score FROM current_state)
SELECT strftime(snapshot_date, '%Y-%m-%d') AS snapshot_date,
       strftime(generated_at, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN microsecond(generated_at) % 1000000 = 0 THEN '' ELSE '.' || lpad(CAST(microsecond(generated_at) % 1000000 AS VARCHAR), 6, '0') END
         || 'Z' AS generated_at,
       CAST(popularity_rank AS VARCHAR) AS popularity_rank, repo_full_name, owner_login, repo_name, repo_url,
       coalesce(description, '') AS description, primary_language,
       CAST(stargazers_count AS VARCHAR) AS stargazers_count, CAST(forks_count AS VARCHAR) AS forks_count,
       CAST(watchers_count AS VARCHAR) AS watchers_count, coalesce(CAST(days_since_push AS VARCHAR), '') AS days_since_push,
       CAST(repo_popularity_score AS VARCHAR) AS repo_popularity_score,
       CASE WHEN is_archived THEN 'true' ELSE 'false' END AS is_archived,
       CASE WHEN is_fork THEN 'true' ELSE 'false' END AS is_fork
FROM (SELECT CAST(meta_fetched_at AS DATE) AS snapshot_date, meta_fetched_at AS generated_at,
       row_number() OVER (ORDER BY repo_popularity_score DESC, stargazers_count DESC, meta_full_name COLLATE "C" ASC) AS popularity_rank,
       meta_full_name AS repo_full_name, meta_owner AS owner_login, meta_repo AS repo_name, html_url AS repo_url,
       description, CASE WHEN language = '' THEN 'Unknown' ELSE language END AS primary_language, stargazers_count, forks_count, watchers_count,
       (DATE '2027-01-15' - CAST(pushed_at AS DATE)) AS days_since_push, repo_popularity_score, archived AS is_archived, fork AS is_fork
FROM scored)
