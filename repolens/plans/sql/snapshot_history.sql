-- Staged snapshot rows, the monthly history and the current state, over snapshot_files.
-- A body counts when it is one JSON object (no byte-order mark), its _meta.entity is exactly
-- 'repository' and its _meta.fetched_at is an ISO-8601 date-time; text fields default to '',
-- counts to 0, flags to false, topics to an empty list.
WITH parsed AS (
    SELECT path, landed_at, body,
           coalesce(json_type(CASE WHEN NOT starts_with(body, chr(65279)) AND json_valid(body)
                                   THEN body END) = 'OBJECT', false) AS is_object
    FROM snapshot_files
),
envelopes AS (
    SELECT path, landed_at, CAST(CASE WHEN is_object THEN body END AS JSON) AS j
    FROM parsed
    WHERE is_object
),
timed AS (
    SELECT *, CASE WHEN regexp_matches(json_extract_string(j, '$._meta.fetched_at'), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(json_extract_string(j, '$._meta.fetched_at'), '(Z|[+-]\d{2}(:?\d{2})?)$') THEN json_extract_string(j, '$._meta.fetched_at') ELSE json_extract_string(j, '$._meta.fetched_at') || 'Z' END AS TIMESTAMPTZ)) END AS fetched_at
    FROM envelopes
),
staged AS (
    SELECT
        CAST(date_trunc('month', fetched_at) AS DATE) AS meta_snapshot_month,
        fetched_at AS meta_fetched_at,
        coalesce(json_extract_string(j, '$._meta.entity'), '') AS meta_entity,
        coalesce(json_extract_string(j, '$._meta.owner'), '') AS meta_owner,
        coalesce(json_extract_string(j, '$._meta.repo'), '') AS meta_repo,
        coalesce(json_extract_string(j, '$._meta.full_name'), '') AS meta_full_name,
        coalesce(json_extract_string(j, '$._meta.run_date'), '') AS meta_run_date,
        coalesce(try_cast(json_extract(j, '$.data.id') AS BIGINT), 0) AS id,
        coalesce(json_extract_string(j, '$.data.node_id'), '') AS node_id,
        coalesce(json_extract_string(j, '$.data.name'), '') AS name,
        coalesce(json_extract_string(j, '$.data.full_name'), '') AS full_name,
        coalesce(try_cast(json_extract(j, '$.data.private') AS BOOLEAN), false) AS private,
        coalesce(json_extract_string(j, '$.data.html_url'), '') AS html_url,
        coalesce(json_extract_string(j, '$.data.description'), '') AS description,
        coalesce(try_cast(json_extract(j, '$.data.fork') AS BOOLEAN), false) AS fork,
        CASE WHEN regexp_matches(json_extract_string(j, '$.data.created_at'), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(json_extract_string(j, '$.data.created_at'), '(Z|[+-]\d{2}(:?\d{2})?)$') THEN json_extract_string(j, '$.data.created_at') ELSE json_extract_string(j, '$.data.created_at') || 'Z' END AS TIMESTAMPTZ)) END AS created_at,
        CASE WHEN regexp_matches(json_extract_string(j, '$.data.updated_at'), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(json_extract_string(j, '$.data.updated_at'), '(Z|[+-]\d{2}(:?\d{2})?)$') THEN json_extract_string(j, '$.data.updated_at') ELSE json_extract_string(j, '$.data.updated_at') || 'Z' END AS TIMESTAMPTZ)) END AS updated_at,
        CASE WHEN regexp_matches(json_extract_string(j, '$.data.pushed_at'), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(json_extract_string(j, '$.data.pushed_at'), '(Z|[+-]\d{2}(:?\d{2})?)$') THEN json_extract_string(j, '$.data.pushed_at') ELSE json_extract_string(j, '$.data.pushed_at') || 'Z' END AS TIMESTAMPTZ)) END AS pushed_at,
        coalesce(json_extract_string(j, '$.data.homepage'), '') AS homepage,
        coalesce(try_cast(json_extract(j, '$.data.size') AS BIGINT), 0) AS size,
        coalesce(try_cast(json_extract(j, '$.data.stargazers_count') AS BIGINT), 0) AS stargazers_count,
        coalesce(try_cast(json_extract(j, '$.data.watchers_count') AS BIGINT), 0) AS watchers_count,
        coalesce(try_cast(json_extract(j, '$.data.forks_count') AS BIGINT), 0) AS forks_count,
        coalesce(try_cast(json_extract(j, '$.data.open_issues_count') AS BIGINT), 0) AS open_issues_count,
        coalesce(json_extract_string(j, '$.data.language'), '') AS language,
        coalesce(try_cast(json_extract(j, '$.data.has_issues') AS BOOLEAN), false) AS has_issues,
        coalesce(try_cast(json_extract(j, '$.data.has_projects') AS BOOLEAN), false) AS has_projects,
        coalesce(try_cast(json_extract(j, '$.data.has_downloads') AS BOOLEAN), false) AS has_downloads,
        coalesce(try_cast(json_extract(j, '$.data.has_wiki') AS BOOLEAN), false) AS has_wiki,
        coalesce(try_cast(json_extract(j, '$.data.has_pages') AS BOOLEAN), false) AS has_pages,
        coalesce(try_cast(json_extract(j, '$.data.has_discussions') AS BOOLEAN), false) AS has_discussions,
        coalesce(try_cast(json_extract(j, '$.data.archived') AS BOOLEAN), false) AS archived,
        coalesce(try_cast(json_extract(j, '$.data.disabled') AS BOOLEAN), false) AS disabled,
        coalesce(try_cast(json_extract(j, '$.data.allow_forking') AS BOOLEAN), false) AS allow_forking,
        coalesce(try_cast(json_extract(j, '$.data.is_template') AS BOOLEAN), false) AS is_template,
        coalesce(json_extract_string(j, '$.data.visibility'), '') AS visibility,
        coalesce(json_extract_string(j, '$.data.default_branch'), '') AS default_branch,
        coalesce(CAST(json_extract(j, '$.data.topics') AS VARCHAR[]), CAST([] AS VARCHAR[])) AS topics,
        coalesce(try_cast(json_extract(j, '$.data.network_count') AS BIGINT), 0) AS network_count,
        coalesce(try_cast(json_extract(j, '$.data.subscribers_count') AS BIGINT), 0) AS subscribers_count,
        coalesce(json_extract_string(j, '$.data.owner.login'), '') AS owner_login,
        coalesce(try_cast(json_extract(j, '$.data.owner.id') AS BIGINT), 0) AS owner_id,
        coalesce(json_extract_string(j, '$.data.owner.type'), '') AS owner_type,
        coalesce(json_extract_string(j, '$.data.owner.html_url'), '') AS owner_html_url,
        coalesce(try_cast(json_extract(j, '$.data.owner.site_admin') AS BOOLEAN), false) AS owner_site_admin,
        coalesce(json_extract_string(j, '$.data.organization.login'), '') AS organization_login,
        coalesce(try_cast(json_extract(j, '$.data.organization.id') AS BIGINT), 0) AS organization_id,
        coalesce(json_extract_string(j, '$.data.organization.type'), '') AS organization_type,
        coalesce(json_extract_string(j, '$.data.organization.html_url'), '') AS organization_html_url,
        coalesce(try_cast(json_extract(j, '$.data.organization.site_admin') AS BOOLEAN), false) AS organization_site_admin,
        coalesce(json_extract_string(j, '$.data.license.key'), '') AS license_key,
        coalesce(json_extract_string(j, '$.data.license.name'), '') AS license_name,
        coalesce(json_extract_string(j, '$.data.license.spdx_id'), '') AS license_spdx_id,
        CASE WHEN json_type(j, '$.data.license.url') IS NULL THEN '' WHEN json_type(j, '$.data.license.url') = 'NULL' THEN NULL ELSE json_extract_string(j, '$.data.license.url') END AS license_url,
        coalesce(try_cast(json_extract(j, '$.data.open_issues') AS BIGINT), 0) AS open_issues,
        path AS source_path,
        landed_at
    FROM timed
    WHERE json_extract_string(j, '$._meta.entity') = 'repository' AND fetched_at IS NOT NULL
),
history AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY meta_snapshot_month, meta_owner, meta_repo
                                     ORDER BY meta_fetched_at DESC, source_path DESC) AS rn
        FROM staged) WHERE rn = 1
),
current_state AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY meta_full_name
                                     ORDER BY meta_fetched_at DESC, source_path DESC) AS rn
        FROM history) WHERE rn = 1
)
