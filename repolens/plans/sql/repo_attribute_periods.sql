-- Runs of a repository's monthly rows that agree in five attributes.
, rows_ AS (
    SELECT meta_full_name AS repo_full_name, meta_snapshot_month AS m, CASE WHEN language = '' THEN 'Unknown' ELSE language END AS primary_language,
           license_key, archived AS is_archived, visibility, default_branch
    FROM history QUALIFY row_number() OVER (PARTITION BY meta_full_name, meta_snapshot_month ORDER BY meta_fetched_at DESC, source_path DESC) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY repo_full_name ORDER BY m)
              - row_number() OVER (PARTITION BY repo_full_name, primary_language, license_key, is_archived, visibility, default_branch ORDER BY m) AS island
    FROM rows_
),
periods AS (
    SELECT repo_full_name, min(m) AS valid_from, primary_language, license_key, is_archived, visibility, default_branch, count(*) AS snapshot_count
    FROM numbered GROUP BY repo_full_name, island, primary_language, license_key, is_archived, visibility, default_branch
)
SELECT repo_full_name, valid_from, lead(valid_from) OVER (PARTITION BY repo_full_name ORDER BY valid_from) AS valid_to,
       primary_language, license_key, is_archived, visibility, default_branch, snapshot_count
FROM periods
