-- Headline figures of the state at the end of each month, built month by month.
, months AS (SELECT CAST(unnest(generate_series(min(meta_snapshot_month), max(meta_snapshot_month), INTERVAL 1 MONTH)) AS DATE) AS snapshot_month FROM history),
states AS (
    SELECT m.snapshot_month, h.*,
           CASE WHEN organization_login <> '' THEN organization_login ELSE owner_login END AS owner_group
    FROM months m JOIN history h ON h.meta_snapshot_month <= m.snapshot_month
    QUALIFY row_number() OVER (PARTITION BY m.snapshot_month, meta_full_name ORDER BY meta_fetched_at DESC, source_path DESC) = 1
)
SELECT snapshot_month, count(*) AS repo_count, count(DISTINCT owner_group) AS owner_count,
       count(DISTINCT CASE WHEN language = '' THEN 'Unknown' ELSE language END) AS language_count,
       (SELECT count(DISTINCT topic) FROM (SELECT unnest(CASE WHEN len(topics) = 0 THEN ['no_topic'] ELSE topics END) AS topic
                                           FROM states t WHERE t.snapshot_month = s.snapshot_month)) AS topic_count,
       sum(stargazers_count) AS total_stars, sum(forks_count) AS total_forks,
       count_if(pushed_at IS NOT NULL AND last_day(snapshot_month) - CAST(pushed_at AS DATE) <= 30) AS active_repo_count,
       count_if(archived) AS archived_repo_count, count_if(meta_snapshot_month < snapshot_month) AS carried_repo_count
FROM states s GROUP BY snapshot_month ORDER BY snapshot_month
