-- Languages, owners and topics of the state at the end of each month, by stars.
, months AS (SELECT CAST(unnest(generate_series(min(meta_snapshot_month), max(meta_snapshot_month), INTERVAL 1 MONTH)) AS DATE) AS snapshot_month FROM history),
states AS (
    SELECT m.snapshot_month, h.*
    FROM months m JOIN history h ON h.meta_snapshot_month <= m.snapshot_month
    QUALIFY row_number() OVER (PARTITION BY m.snapshot_month, meta_full_name ORDER BY meta_fetched_at DESC, source_path DESC) = 1
),
held AS (
    SELECT snapshot_month, 'language' AS kind, CASE WHEN language = '' THEN 'Unknown' ELSE language END AS value, stargazers_count FROM states
    UNION ALL
    SELECT snapshot_month, 'owner', CASE WHEN organization_login <> '' THEN organization_login ELSE owner_login END, stargazers_count FROM states
    UNION ALL
    SELECT snapshot_month, 'topic', unnest(CASE WHEN len(topics) = 0 THEN ['no_topic'] ELSE topics END), stargazers_count FROM states
),
totals AS (SELECT snapshot_month, sum(stargazers_count) AS all_stars FROM states GROUP BY snapshot_month),
sums AS (SELECT snapshot_month, kind, value, count(*) AS repo_count, sum(stargazers_count) AS total_stars FROM held GROUP BY ALL)
SELECT snapshot_month, kind, value, repo_count, total_stars,
       CASE WHEN all_stars > 0 THEN total_stars / all_stars ELSE 0 END AS star_share,
       CAST(row_number() OVER (PARTITION BY snapshot_month, kind ORDER BY total_stars DESC, repo_count DESC, value COLLATE "C") AS INTEGER) AS star_rank
FROM sums JOIN totals USING (snapshot_month)
