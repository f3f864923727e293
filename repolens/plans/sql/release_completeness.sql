-- Missing and unexpected files per build.
WITH listed AS (SELECT build_id, list(DISTINCT path) AS paths FROM release_files GROUP BY 1),
b AS (SELECT DISTINCT r.build_id, coalesce(l.paths, []) AS paths FROM releases r LEFT JOIN listed l USING (build_id))
SELECT build_id,
       list_sort(list_filter(['build_meta.json', 'language_summary.csv', 'owner_summary.csv', 'repo_top.csv', 'repo_trend_monthly.csv', 'site_kpis.csv', 'topic_summary.csv'], lambda x: NOT list_contains(paths, x))) AS missing,
       list_sort(list_filter(paths, lambda x: NOT list_contains(['build_meta.json', 'language_summary.csv', 'owner_summary.csv', 'repo_top.csv', 'repo_trend_monthly.csv', 'site_kpis.csv', 'topic_summary.csv'], x))) AS unexpected,
       len(list_filter(['build_meta.json', 'language_summary.csv', 'owner_summary.csv', 'repo_top.csv', 'repo_trend_monthly.csv', 'site_kpis.csv', 'topic_summary.csv'], lambda x: NOT list_contains(paths, x))) = 0
         AND len(list_filter(paths, lambda x: NOT list_contains(['build_meta.json', 'language_summary.csv', 'owner_summary.csv', 'repo_top.csv', 'repo_trend_monthly.csv', 'site_kpis.csv', 'topic_summary.csv'], x))) = 0 AS complete
FROM b
