-- Repositories (by API id) seen under more than one name.
, names AS (
    SELECT id, meta_full_name, min(meta_fetched_at) AS first_fetched_at,
           max(meta_fetched_at) AS last_fetched_at, count(*) AS snapshots
    FROM (SELECT DISTINCT ON (source_path) * FROM staged) WHERE id <> 0 GROUP BY 1, 2
)
SELECT id, meta_full_name, first_fetched_at, last_fetched_at, snapshots, names_for_id
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS names_for_id FROM names)
WHERE names_for_id > 1
ORDER BY id, first_fetched_at
