-- Catalog URLs classified and split.
SELECT line_no, url, CASE WHEN status = 'valid' THEN segs[1] END AS owner,
       CASE WHEN status = 'valid' THEN segs[2] END AS repo, status
FROM (SELECT line_no, url, segs,
           CASE WHEN NOT regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://')
                     OR regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1) NOT IN ('github.com', 'www.github.com')
                     OR len(segs) < 2 OR regexp_matches(url, '\s') THEN 'invalid'
                WHEN len(segs) > 2 OR segs[2] LIKE '%http://%' OR segs[2] LIKE '%https://%' OR segs[2] LIKE '%github.com%' THEN 'malformed'
                ELSE 'valid' END AS status
    FROM (SELECT line_no, url,
                 list_filter(string_split(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1), ';[^/]*$', ''), '/'), lambda x: x <> '') AS segs
          FROM (SELECT * FROM (SELECT line_no, regexp_replace(url, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS url FROM url_catalog) WHERE url IS NOT NULL AND url <> '')))
