-- The topic summary with the date of its newest fetch first.
SELECT CAST(snapshot_at AS DATE) AS snapshot_date, topic, repo_count, repo_uniq_count, total_stars, avg_stars, median_stars, total_forks, total_watchers, archived_repo_count
FROM (SELECT topic, count(*) AS repo_count, count(DISTINCT meta_full_name) AS repo_uniq_count,
       sum(stargazers_count) AS total_stars, avg(stargazers_count) AS avg_stars,
       CAST(list_sort(list(stargazers_count))[CAST(floor(count(*) / 2) AS BIGINT) + 1] AS DOUBLE) AS median_stars,
       sum(forks_count) AS total_forks, sum(watchers_count) AS total_watchers,
       count_if(archived) AS archived_repo_count, max(meta_fetched_at) AS snapshot_at
FROM (SELECT meta_full_name, unnest(CASE WHEN len(topics) = 0 THEN ['no_topic'] ELSE topics END) AS topic, meta_fetched_at, archived, stargazers_count, forks_count, watchers_count FROM current_state)
GROUP BY 1)
ORDER BY snapshot_date DESC, total_stars DESC, repo_count DESC, topic COLLATE "C" ASC
