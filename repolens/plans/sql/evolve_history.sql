-- Run 1 without open_issues (read as 0), then a batch carrying it under the high-water mark.
, run1 AS (SELECT * REPLACE (0 AS open_issues) FROM staged WHERE landed_at < TIMESTAMP '2026-07-01 00:00:00'),
mark AS (SELECT coalesce(max(meta_fetched_at), TIMESTAMP '1970-01-01') AS m FROM run1),
run2 AS (SELECT s.* FROM staged s, mark WHERE s.meta_fetched_at > mark.m),
loaded AS (SELECT * FROM run1 UNION ALL SELECT * FROM run2)
SELECT meta_snapshot_month, meta_fetched_at, meta_entity, meta_owner, meta_repo, meta_full_name, meta_run_date, id, node_id, name, full_name, private, html_url, description, fork, created_at, updated_at, pushed_at, homepage, size, stargazers_count, watchers_count, forks_count, open_issues_count, language, has_issues, has_projects, has_downloads, has_wiki, has_pages, has_discussions, archived, disabled, allow_forking, is_template, visibility, default_branch, topics, network_count, subscribers_count, owner_login, owner_id, owner_type, owner_html_url, owner_site_admin, organization_login, organization_id, organization_type, organization_html_url, organization_site_admin, license_key, license_name, license_spdx_id, license_url, open_issues
FROM (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY meta_snapshot_month, meta_owner, meta_repo
                                     ORDER BY meta_fetched_at DESC, source_path DESC) AS rn
        FROM loaded) WHERE rn = 1)
