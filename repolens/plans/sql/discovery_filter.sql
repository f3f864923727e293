-- The 10 most recently updated qualifying candidates.
WITH q AS (
    SELECT * FROM search_candidates
    WHERE readme IS NOT NULL AND contains(lower(readme), 'data warehouse') AND NOT archived AND NOT fork
      AND pushed_at IS NOT NULL AND CAST(pushed_at AS DATE) >= DATE '2027-01-02' - 365
),
one AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY updated_at DESC, candidate_id) AS rn FROM q) WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC, full_name COLLATE "C") AS INTEGER) AS pick_rank,
       full_name, html_url, updated_at, stargazers_count
FROM one ORDER BY updated_at DESC, full_name COLLATE "C" LIMIT 10
