-- Per language bucket of the current state.
SELECT CASE WHEN language = '' THEN 'Unknown' ELSE language END AS language, count(*) AS repo_count, sum(stargazers_count) AS total_stars,
       avg(stargazers_count) AS avg_stars,
       CAST(list_sort(list(stargazers_count))[CAST(floor(count(*) / 2) AS BIGINT) + 1] AS DOUBLE) AS median_stars,
       sum(forks_count) AS total_forks, avg(forks_count) AS avg_forks,
       sum(watchers_count) AS total_watchers, sum(open_issues_count) AS total_open_issues,
       count_if(archived) AS archived_repo_count,
       count_if(pushed_at IS NOT NULL AND (DATE '2027-01-15' - CAST(pushed_at AS DATE)) > 90) AS stale_repo_count,
       max(meta_fetched_at) AS snapshot_at
FROM current_state
GROUP BY 1
