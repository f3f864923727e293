-- One row of headline KPIs.
SELECT CAST(max(meta_fetched_at) AS DATE) AS snapshot_date, max(meta_fetched_at) AS generated_at,
       count(*) AS repo_count, count(DISTINCT CASE WHEN organization_login IS NOT NULL AND organization_login <> '' THEN organization_login ELSE owner_login END) AS owner_count,
       count(DISTINCT CASE WHEN language = '' THEN 'Unknown' ELSE language END) AS language_count,
       (SELECT count(DISTINCT topic) FROM (SELECT meta_full_name, unnest(CASE WHEN len(topics) = 0 THEN ['no_topic'] ELSE topics END) AS topic, meta_fetched_at, archived, stargazers_count, forks_count, watchers_count FROM current_state)) AS topic_count,
       coalesce(sum(stargazers_count), 0) AS total_stars, coalesce(sum(forks_count), 0) AS total_forks,
       count_if(pushed_at IS NOT NULL AND (DATE '2027-01-15' - CAST(pushed_at AS DATE)) <= 30) AS active_repo_count,
       count_if(archived) AS archived_repo_count
FROM current_state
