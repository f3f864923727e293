-- Key values occurring more than once per declared unique key (single keys ignore NULLs).
, scored AS (SELECT *, round_even((0.6 * ln(1 + stargazers_count) + 0.3 * ln(1 + forks_count) + 0.1 * ln(1 + watchers_count)) * 10000, 0) / 10000 AS repo_popularity_score FROM current_state),
top AS (SELECT CAST(meta_fetched_at AS DATE) AS snapshot_date, meta_fetched_at AS generated_at,        row_number() OVER (ORDER BY repo_popularity_score DESC, stargazers_count DESC, meta_full_name COLLATE "C" ASC) AS popularity_rank,        meta_full_name AS repo_full_name, meta_owner AS owner_login, meta_repo AS repo_name, html_url AS repo_url,        description, CASE WHEN language = '' THEN 'Unknown' ELSE language END AS primary_language, stargazers_count, forks_count, watchers_count,        (DATE '2027-01-15' - CAST(pushed_at AS DATE)) AS days_since_push, repo_popularity_score, archived AS is_archived, fork AS is_fork FROM scored)
SELECT 'current_state' AS model, 'meta_full_name' AS key_columns, (SELECT count(*) FROM (SELECT meta_full_name FROM current_state WHERE meta_full_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'repo_latest' AS model, 'meta_full_name' AS key_columns, (SELECT count(*) FROM (SELECT meta_full_name FROM current_state WHERE meta_full_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'repo_health' AS model, 'meta_full_name' AS key_columns, (SELECT count(*) FROM (SELECT meta_full_name FROM current_state WHERE meta_full_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'popularity_ranking' AS model, 'meta_full_name' AS key_columns, (SELECT count(*) FROM (SELECT meta_full_name FROM current_state WHERE meta_full_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'language_summary' AS model, 'language' AS key_columns, (SELECT count(*) FROM (SELECT language FROM (SELECT CASE WHEN language = '' THEN 'Unknown' ELSE language END AS language, count(*) AS repo_count, sum(stargazers_count) AS total_stars,        avg(stargazers_count) AS avg_stars,        CAST(list_sort(list(stargazers_count))[CAST(floor(count(*) / 2) AS BIGINT) + 1] AS DOUBLE) AS median_stars,        sum(forks_count) AS total_forks, avg(forks_count) AS avg_forks,        sum(watchers_count) AS total_watchers, sum(open_issues_count) AS total_open_issues,        count_if(archived) AS archived_repo_count,        count_if(pushed_at IS NOT NULL AND (DATE '2027-01-15' - CAST(pushed_at AS DATE)) > 90) AS stale_repo_count,        max(meta_fetched_at) AS snapshot_at FROM current_state GROUP BY 1) WHERE language IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'topic_summary' AS model, 'topic' AS key_columns, (SELECT count(*) FROM (SELECT topic FROM (SELECT topic, count(*) AS repo_count, count(DISTINCT meta_full_name) AS repo_uniq_count,        sum(stargazers_count) AS total_stars, avg(stargazers_count) AS avg_stars,        CAST(list_sort(list(stargazers_count))[CAST(floor(count(*) / 2) AS BIGINT) + 1] AS DOUBLE) AS median_stars,        sum(forks_count) AS total_forks, sum(watchers_count) AS total_watchers,        count_if(archived) AS archived_repo_count, max(meta_fetched_at) AS snapshot_at FROM (SELECT meta_full_name, unnest(CASE WHEN len(topics) = 0 THEN ['no_topic'] ELSE topics END) AS topic, meta_fetched_at, archived, stargazers_count, forks_count, watchers_count FROM current_state) GROUP BY 1) WHERE topic IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'owner_summary' AS model, 'owner_group' AS key_columns, (SELECT count(*) FROM (SELECT owner_group FROM (SELECT CASE WHEN organization_login IS NOT NULL AND organization_login <> '' THEN organization_login ELSE owner_login END AS owner_group, count(*) AS repo_count, sum(stargazers_count) AS total_stars,        avg(stargazers_count) AS avg_stars, sum(forks_count) AS total_forks,        sum(watchers_count) AS total_watchers, sum(open_issues_count) AS total_open_issues,        count_if(archived) AS archived_repo_count,        count_if(pushed_at IS NOT NULL AND (DATE '2027-01-15' - CAST(pushed_at AS DATE)) <= 30) AS active_repo_count,        count(DISTINCT CASE WHEN language = '' THEN 'Unknown' ELSE language END) AS language_count, max(meta_fetched_at) AS snapshot_at FROM current_state GROUP BY 1) WHERE owner_group IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'site_kpis' AS model, 'snapshot_date' AS key_columns, (SELECT count(*) FROM (SELECT snapshot_date FROM (SELECT CAST(max(meta_fetched_at) AS DATE) AS snapshot_date, max(meta_fetched_at) AS generated_at,        count(*) AS repo_count, count(DISTINCT CASE WHEN organization_login IS NOT NULL AND organization_login <> '' THEN organization_login ELSE owner_login END) AS owner_count,        count(DISTINCT CASE WHEN language = '' THEN 'Unknown' ELSE language END) AS language_count,        (SELECT count(DISTINCT topic) FROM (SELECT meta_full_name, unnest(CASE WHEN len(topics) = 0 THEN ['no_topic'] ELSE topics END) AS topic, meta_fetched_at, archived, stargazers_count, forks_count, watchers_count FROM current_state)) AS topic_count,        coalesce(sum(stargazers_count), 0) AS total_stars, coalesce(sum(forks_count), 0) AS total_forks,        count_if(pushed_at IS NOT NULL AND (DATE '2027-01-15' - CAST(pushed_at AS DATE)) <= 30) AS active_repo_count,        count_if(archived) AS archived_repo_count FROM current_state) WHERE snapshot_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'repo_top' AS model, 'snapshot_date,repo_full_name' AS key_columns, (SELECT count(*) FROM (SELECT snapshot_date, repo_full_name FROM top GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'repo_top' AS model, 'snapshot_date,popularity_rank' AS key_columns, (SELECT count(*) FROM (SELECT snapshot_date, popularity_rank FROM top GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'repo_trend_monthly' AS model, 'snapshot_month,repo_full_name' AS key_columns, (SELECT count(*) FROM (SELECT snapshot_month, repo_full_name FROM (SELECT * FROM (SELECT meta_snapshot_month AS snapshot_month, meta_full_name AS repo_full_name, meta_owner AS owner_login, meta_repo AS repo_name,         CASE WHEN language = '' THEN 'Unknown' ELSE language END AS primary_language, stargazers_count, forks_count, watchers_count, open_issues_count, round_even((0.6 * ln(1 + stargazers_count) + 0.3 * ln(1 + forks_count) + 0.1 * ln(1 + watchers_count)) * 10000, 0) / 10000 AS repo_popularity_score  FROM (SELECT *, row_number() OVER (PARTITION BY meta_full_name, meta_snapshot_month ORDER BY meta_fetched_at DESC, source_path DESC) AS rn2 FROM history)  WHERE rn2 = 1)) GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'publish_owner_summary' AS model, 'snapshot_date,owner_group' AS key_columns, (SELECT count(*) FROM (SELECT snapshot_date, owner_group FROM (SELECT CAST(snapshot_at AS DATE) AS snapshot_date, owner_group, repo_count, total_stars, avg_stars, total_forks, total_watchers, total_open_issues, archived_repo_count, active_repo_count, language_count FROM (SELECT CASE WHEN organization_login IS NOT NULL AND organization_login <> '' THEN organization_login ELSE owner_login END AS owner_group, count(*) AS repo_count, sum(stargazers_count) AS total_stars,        avg(stargazers_count) AS avg_stars, sum(forks_count) AS total_forks,        sum(watchers_count) AS total_watchers, sum(open_issues_count) AS total_open_issues,        count_if(archived) AS archived_repo_count,        count_if(pushed_at IS NOT NULL AND (DATE '2027-01-15' - CAST(pushed_at AS DATE)) <= 30) AS active_repo_count,        count(DISTINCT CASE WHEN language = '' THEN 'Unknown' ELSE language END) AS language_count, max(meta_fetched_at) AS snapshot_at FROM current_state GROUP BY 1) ORDER BY snapshot_date DESC, total_stars DESC, repo_count DESC, owner_group COLLATE "C" ASC) GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'publish_language_summary' AS model, 'snapshot_date,language' AS key_columns, (SELECT count(*) FROM (SELECT snapshot_date, language FROM (SELECT CAST(snapshot_at AS DATE) AS snapshot_date, language, repo_count, total_stars, avg_stars, median_stars, total_forks, avg_forks, total_watchers, total_open_issues, archived_repo_count, stale_repo_count FROM (SELECT CASE WHEN language = '' THEN 'Unknown' ELSE language END AS language, count(*) AS repo_count, sum(stargazers_count) AS total_stars,        avg(stargazers_count) AS avg_stars,        CAST(list_sort(list(stargazers_count))[CAST(floor(count(*) / 2) AS BIGINT) + 1] AS DOUBLE) AS median_stars,        sum(forks_count) AS total_forks, avg(forks_count) AS avg_forks,        sum(watchers_count) AS total_watchers, sum(open_issues_count) AS total_open_issues,        count_if(archived) AS archived_repo_count,        count_if(pushed_at IS NOT NULL AND (DATE '2027-01-15' - CAST(pushed_at AS DATE)) > 90) AS stale_repo_count,        max(meta_fetched_at) AS snapshot_at FROM current_state GROUP BY 1) ORDER BY snapshot_date DESC, total_stars DESC, repo_count DESC, language COLLATE "C" ASC) GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'publish_topic_summary' AS model, 'snapshot_date,topic' AS key_columns, (SELECT count(*) FROM (SELECT snapshot_date, topic FROM (SELECT CAST(snapshot_at AS DATE) AS snapshot_date, topic, repo_count, repo_uniq_count, total_stars, avg_stars, median_stars, total_forks, total_watchers, archived_repo_count FROM (SELECT topic, count(*) AS repo_count, count(DISTINCT meta_full_name) AS repo_uniq_count,        sum(stargazers_count) AS total_stars, avg(stargazers_count) AS avg_stars,        CAST(list_sort(list(stargazers_count))[CAST(floor(count(*) / 2) AS BIGINT) + 1] AS DOUBLE) AS median_stars,        sum(forks_count) AS total_forks, sum(watchers_count) AS total_watchers,        count_if(archived) AS archived_repo_count, max(meta_fetched_at) AS snapshot_at FROM (SELECT meta_full_name, unnest(CASE WHEN len(topics) = 0 THEN ['no_topic'] ELSE topics END) AS topic, meta_fetched_at, archived, stargazers_count, forks_count, watchers_count FROM current_state) GROUP BY 1) ORDER BY snapshot_date DESC, total_stars DESC, repo_count DESC, topic COLLATE "C" ASC) GROUP BY ALL HAVING count(*) > 1)) AS violations
