-- Rows of the published ranking that are new or differ from those built from the files of the current release.
, released AS (SELECT max(generated_at) AS generated_at FROM releases),
states AS (
    SELECT *, true AS after FROM staged
    UNION ALL
    SELECT *, false FROM staged WHERE landed_at <= (SELECT generated_at FROM released)
),
months AS (SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY after, meta_snapshot_month, meta_owner, meta_repo ORDER BY meta_fetched_at DESC, source_path DESC) = 1),
newest AS (SELECT *, round_even((0.6 * ln(1 + stargazers_count) + 0.3 * ln(1 + forks_count) + 0.1 * ln(1 + watchers_count)) * 10000, 0) / 10000 AS score
           FROM months QUALIFY row_number() OVER (PARTITION BY after, meta_full_name ORDER BY meta_fetched_at DESC, source_path DESC) = 1),
ranking AS (
    SELECT after, meta_full_name AS repo_full_name,
           row_number() OVER (PARTITION BY after ORDER BY score DESC, stargazers_count DESC, meta_full_name COLLATE "C") AS popularity_rank,
           meta_owner AS owner_login, meta_repo AS repo_name, html_url AS repo_url, description,
           CASE WHEN language = '' THEN 'Unknown' ELSE language END AS primary_language, stargazers_count, forks_count,
           watchers_count, DATE '2027-01-15' - CAST(pushed_at AS DATE) AS days_since_push, score AS repo_popularity_score,
           archived AS is_archived, fork AS is_fork
    FROM newest
),
compared AS (
    SELECT n.repo_full_name, o.repo_full_name IS NULL AS added, o.popularity_rank AS old_rank, n.popularity_rank AS new_rank,
           n.stargazers_count - o.stargazers_count AS star_change,
           list_filter([CASE WHEN n.days_since_push IS DISTINCT FROM o.days_since_push THEN 'days_since_push' END,
                        CASE WHEN n.description IS DISTINCT FROM o.description THEN 'description' END,
                        CASE WHEN n.forks_count IS DISTINCT FROM o.forks_count THEN 'forks_count' END,
                        CASE WHEN n.is_archived IS DISTINCT FROM o.is_archived THEN 'is_archived' END,
                        CASE WHEN n.is_fork IS DISTINCT FROM o.is_fork THEN 'is_fork' END,
                        CASE WHEN n.owner_login IS DISTINCT FROM o.owner_login THEN 'owner_login' END,
                        CASE WHEN n.popularity_rank IS DISTINCT FROM o.popularity_rank THEN 'popularity_rank' END,
                        CASE WHEN n.primary_language IS DISTINCT FROM o.primary_language THEN 'primary_language' END,
                        CASE WHEN n.repo_name IS DISTINCT FROM o.repo_name THEN 'repo_name' END,
                        CASE WHEN n.repo_popularity_score IS DISTINCT FROM o.repo_popularity_score THEN 'repo_popularity_score' END,
                        CASE WHEN n.repo_url IS DISTINCT FROM o.repo_url THEN 'repo_url' END,
                        CASE WHEN n.stargazers_count IS DISTINCT FROM o.stargazers_count THEN 'stargazers_count' END,
                        CASE WHEN n.watchers_count IS DISTINCT FROM o.watchers_count THEN 'watchers_count' END],
                       lambda x: x IS NOT NULL) AS differing
    FROM ranking n LEFT JOIN ranking o ON o.repo_full_name = n.repo_full_name AND NOT o.after
    WHERE n.after
)
SELECT repo_full_name, CASE WHEN added THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN added THEN [] ELSE differing END AS changed_columns, old_rank, new_rank, star_change
FROM compared WHERE added OR len(differing) > 0
