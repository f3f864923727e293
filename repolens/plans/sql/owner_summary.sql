-- Per owner group of the current state.
SELECT CASE WHEN organization_login IS NOT NULL AND organization_login <> '' THEN organization_login ELSE owner_login END AS owner_group, count(*) AS repo_count, sum(stargazers_count) AS total_stars,
       avg(stargazers_count) AS avg_stars, sum(forks_count) AS total_forks,
       sum(watchers_count) AS total_watchers, sum(open_issues_count) AS total_open_issues,
       count_if(archived) AS archived_repo_count,
       count_if(pushed_at IS NOT NULL AND (DATE '2027-01-15' - CAST(pushed_at AS DATE)) <= 30) AS active_repo_count,
       count(DISTINCT CASE WHEN language = '' THEN 'Unknown' ELSE language END) AS language_count, max(meta_fetched_at) AS snapshot_at
FROM current_state
GROUP BY 1
