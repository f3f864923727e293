-- Catalog entries with the reason to drop them, or the URL to keep.
WITH latest AS (
    SELECT owner, repo, http_status FROM fetch_outcomes
    QUALIFY row_number() OVER (PARTITION BY owner, repo ORDER BY requested_at DESC, attempt_id DESC) = 1
),
parsed AS (
    {{parse_repo_urls}}
),
judged AS (
    SELECT p.*, CASE WHEN status <> 'valid' THEN 'invalid' WHEN http_status = 404 THEN 'gone'
                     WHEN row_number() OVER (PARTITION BY p.owner, p.repo ORDER BY line_no) > 1 THEN 'repeat' ELSE 'keep' END AS verdict
    FROM parsed p LEFT JOIN latest l ON l.owner = p.owner AND l.repo = p.repo
)
SELECT line_no, url, verdict, CASE WHEN verdict = 'keep' THEN 'https://github.com/' || owner || '/' || repo END AS clean_url
FROM judged ORDER BY line_no
