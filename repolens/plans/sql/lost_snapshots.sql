-- Landed repository months without a usable file.
, named AS (
    SELECT f.path, regexp_extract(f.path, '^extract_date=([^/]*)/owner=([^/]*)/repo=([^/]*)/[^/]*$', ['extract_date', 'owner', 'repo']) AS n
    FROM snapshot_files f WHERE regexp_matches(f.path, '^extract_date=([^/]*)/owner=([^/]*)/repo=([^/]*)/[^/]*$')
),
rejects AS ({{snapshot_rejects}})
SELECT n.extract_date AS extract_date, n.owner AS owner, n.repo AS repo, count(DISTINCT named.path) AS file_count,
       arg_max(r.reason, named.path) AS reason, n.extract_date = '2027-01-01' AS refetch
FROM named LEFT JOIN (SELECT DISTINCT path, reason FROM rejects) r ON r.path = named.path
GROUP BY n HAVING count(*) = count(r.path)
