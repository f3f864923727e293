-- Snapshot files landed for run month 2027-01 from the successful fetch attempts.
WITH scanned AS (
    SELECT line_no, regexp_replace(url, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS url
    FROM url_catalog
),
parsed AS (
    SELECT line_no, url,
           list_filter(string_split(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1), ';[^/]*$', ''), '/'), lambda x: x <> '') AS segs
    FROM scanned WHERE url IS NOT NULL AND url <> ''
),
valid AS (
    SELECT DISTINCT segs[1] AS owner, segs[2] AS repo FROM parsed
    WHERE regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://')
      AND regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1) IN ('github.com', 'www.github.com')
      AND len(segs) = 2 AND NOT regexp_matches(url, '\s')
      AND segs[2] NOT LIKE '%http://%' AND segs[2] NOT LIKE '%https://%' AND segs[2] NOT LIKE '%github.com%'
),
landed AS (
    SELECT DISTINCT regexp_extract(path, '^extract_date=2027-01-01/owner=([^/]*)/repo=([^/]*)/', 1) AS owner,
                    regexp_extract(path, '^extract_date=2027-01-01/owner=([^/]*)/repo=([^/]*)/', 2) AS repo
    FROM snapshot_files WHERE starts_with(path, 'extract_date=2027-01-01/')
),
todo AS (
    SELECT v.* FROM valid v LEFT JOIN landed l ON l.owner = v.owner AND l.repo = v.repo
    WHERE l.owner IS NULL OR l.owner = ''
),
saved AS (
    SELECT t.owner, t.repo, o.requested_at, o.payload FROM todo t
    JOIN (SELECT *, row_number() OVER (PARTITION BY owner, repo ORDER BY attempt_id) AS rn
          FROM fetch_outcomes WHERE http_status = 200) o
      ON o.owner = t.owner AND o.repo = t.repo AND o.rn = 1
),
stamped AS (SELECT *, date_trunc('second', requested_at) AS fetched_at FROM saved)
SELECT '2027-01-01' AS extract_date, owner, repo, owner || '/' || repo AS full_name, fetched_at,
       'extract_date=2027-01-01/owner=' || owner || '/repo=' || repo || '/' || owner || '__' || repo || '__'
         || strftime(fetched_at, '%Y%m%dT%H%M%SZ') || '.json' AS path,
       '{"_meta": ' || to_json({'entity': 'repository', 'owner': owner, 'repo': repo,
                                'full_name': owner || '/' || repo, 'run_date': '2027-01-01',
                                'fetched_at': strftime(fetched_at, '%Y-%m-%dT%H:%M:%SZ')})
         || ', "data": ' || payload || '}' AS body
FROM stamped
