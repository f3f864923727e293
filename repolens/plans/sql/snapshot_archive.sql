-- Files of each extract date, each kept once.
SELECT extract_date, sum(listed)::BIGINT AS files_listed, count(*) AS files_kept, sum(strlen(body))::BIGINT AS body_bytes
FROM (SELECT path, any_value(body) AS body, count(*) AS listed, regexp_extract(path, '^extract_date=([^/]*)', 1) AS extract_date
      FROM snapshot_files GROUP BY path)
GROUP BY extract_date ORDER BY extract_date
