-- Hit URLs not in the catalog.
WITH pages AS (
    SELECT *, coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_object
    FROM search_responses
),
sized AS (
    SELECT *, coalesce(CASE WHEN json_type(CASE WHEN is_object THEN body END, '$.items') = 'ARRAY' THEN json_array_length(CASE WHEN is_object THEN body END, '$.items') END, -1) AS n_items
    FROM pages
),
flagged AS (
    SELECT *, coalesce(http_status = 200, false) AND is_object AND n_items > 0 AS counts,
           NOT (coalesce(http_status = 200, false) AND is_object AND n_items > 0) OR n_items < per_page AS terminal
    FROM sized
),
stops AS (
    SELECT search_run, query, page AS stop_page, response_id AS stop_id FROM (
        SELECT *, row_number() OVER (PARTITION BY search_run, query ORDER BY page, response_id) AS rn
        FROM flagged WHERE terminal) WHERE rn = 1
),
kept AS (
    SELECT f.* FROM flagged f LEFT JOIN stops s USING (search_run, query)
    WHERE f.counts AND (s.stop_page IS NULL OR f.page < s.stop_page OR (f.page = s.stop_page AND f.response_id <= s.stop_id))
),
items AS (
    SELECT response_id, search_run, query, page, CAST(pos AS INTEGER) AS pos,
           json_extract_string(body, '$.items[' || pos || '].html_url') AS url
    FROM (SELECT *, unnest(range(CAST(n_items AS BIGINT))) AS pos FROM kept)
),
hits AS (SELECT * FROM items WHERE url IS NOT NULL AND url <> ''),
found AS (
    SELECT url, response_id AS first_response_id, pos AS first_pos,
           row_number() OVER (ORDER BY response_id, pos) AS seen_order
    FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY response_id, pos) AS rn FROM hits) WHERE rn = 1
),
catalog AS (SELECT * FROM (SELECT line_no, regexp_replace(url, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS url FROM url_catalog) WHERE url IS NOT NULL AND url <> '')
SELECT url, seen_order FROM found WHERE url NOT IN (SELECT url FROM catalog)
