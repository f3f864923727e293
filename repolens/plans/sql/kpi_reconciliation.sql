-- Language and owner summary totals against the KPIs.
, kpis AS (SELECT CAST(max(meta_fetched_at) AS DATE) AS snapshot_date, max(meta_fetched_at) AS generated_at,
       count(*) AS repo_count, count(DISTINCT CASE WHEN organization_login IS NOT NULL AND organization_login <> '' THEN organization_login ELSE owner_login END) AS owner_count,
       count(DISTINCT CASE WHEN language = '' THEN 'Unknown' ELSE language END) AS language_count,
       (SELECT count(DISTINCT topic) FROM (SELECT meta_full_name, unnest(CASE WHEN len(topics) = 0 THEN ['no_topic'] ELSE topics END) AS topic, meta_fetched_at, archived, stargazers_count, forks_count, watchers_count FROM current_state)) AS topic_count,
       coalesce(sum(stargazers_count), 0) AS total_stars, coalesce(sum(forks_count), 0) AS total_forks,
       count_if(pushed_at IS NOT NULL AND (DATE '2027-01-15' - CAST(pushed_at AS DATE)) <= 30) AS active_repo_count,
       count_if(archived) AS archived_repo_count
FROM current_state),
sums AS (
    SELECT 'language_summary' AS source, sum(repo_count) AS repo_count, sum(total_stars) AS total_stars, sum(total_forks) AS total_forks FROM (SELECT CASE WHEN language = '' THEN 'Unknown' ELSE language END AS language, count(*) AS repo_count, sum(stargazers_count) AS total_stars,
       avg(stargazers_count) AS avg_stars,
       CAST(list_sort(list(stargazers_count))[CAST(floor(count(*) / 2) AS BIGINT) + 1] AS DOUBLE) AS median_stars,
       sum(forks_count) AS total_forks, avg(forks_count) AS avg_forks,
       sum(watchers_count) AS total_watchers, sum(open_issues_count) AS total_open_issues,
       count_if(archived) AS archived_repo_count,
       count_if(pushed_at IS NOT NULL AND (DATE '2027-01-15' - CAST(pushed_at AS DATE)) > 90) AS stale_repo_count,
       max(meta_fetched_at) AS snapshot_at
FROM current_state
GROUP BY 1)
    UNION ALL
    SELECT 'owner_summary', sum(repo_count), sum(total_stars), sum(total_forks) FROM (SELECT CASE WHEN organization_login IS NOT NULL AND organization_login <> '' THEN organization_login ELSE owner_login END AS owner_group, count(*) AS repo_count, sum(stargazers_count) AS total_stars,
       avg(stargazers_count) AS avg_stars, sum(forks_count) AS total_forks,
       sum(watchers_count) AS total_watchers, sum(open_issues_count) AS total_open_issues,
       count_if(archived) AS archived_repo_count,
       count_if(pushed_at IS NOT NULL AND (DATE '2027-01-15' - CAST(pushed_at AS DATE)) <= 30) AS active_repo_count,
       count(DISTINCT CASE WHEN language = '' THEN 'Unknown' ELSE language END) AS language_count, max(meta_fetched_at) AS snapshot_at
FROM current_state
GROUP BY 1)
)
SELECT source, CAST(coalesce(s.repo_count, 0) AS BIGINT) AS repo_count, CAST(coalesce(s.total_stars, 0) AS BIGINT) AS total_stars,
       CAST(coalesce(s.total_forks, 0) AS BIGINT) AS total_forks,
       k.repo_count AS kpi_repo_count, k.total_stars AS kpi_total_stars, k.total_forks AS kpi_total_forks,
       coalesce(s.repo_count = k.repo_count AND s.total_stars = k.total_stars AND s.total_forks = k.total_forks, false) AS agrees
FROM sums s, kpis k
