"""URL validation, fetch planning and search paging on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

from helpers import files_df
from repolens.operators import catalog as C
from repolens.operators import discovery as D
from repolens.sources.catalog import catalog_scan


def test_url_classes(spark):
    urls = ["https://github.com/a/b/", "https://github.com/a/b?tab=x", "https://github.com:443/a/b",
            "github.com/a/b", "https://github.com/a/b/tree/main", "http://www.github.com/a/b.git",
            "https://GitHub.com/a/b", "https://github.com/a", "https://github.com/a/bgithub.com",
            "https://github.com/a/b https://github.com/c/d", "ftp://github.com/a/b",
            "https://github.com//a//b//", "  https://github.com/a/c\t", None, "   "]
    cat = spark.createDataFrame(list(enumerate(urls)), "line_no long, url string")
    got = {r.line_no: (r.status, r.owner, r.repo) for r in C.parse_repo_urls(catalog_scan(cat)).collect()}
    assert got == {0: ("valid", "a", "b"), 1: ("valid", "a", "b"), 2: ("invalid", None, None),
                   3: ("invalid", None, None), 4: ("malformed", None, None),
                   5: ("valid", "a", "b.git"), 6: ("invalid", None, None), 7: ("invalid", None, None),
                   8: ("malformed", None, None), 9: ("invalid", None, None), 10: ("valid", "a", "b"),
                   11: ("valid", "a", "b"), 12: ("valid", "a", "c")}


def test_fetch_plan_skips_landed_and_forces(spark):
    cat = spark.createDataFrame([(1, "https://github.com/o/a"), (2, "https://github.com/o/b"),
                                 (3, "https://github.com/o/a")], "line_no long, url string")
    parsed = C.parse_repo_urls(catalog_scan(cat))
    files = files_df(spark, [("extract_date=2027-01-01/owner=o/repo=a/o__a__x.json", "{}", "2027-01-02 00:00:00"),
                             ("extract_date=2026-12-01/owner=o/repo=b/o__b__x.json", "{}", "2026-12-02 00:00:00")])
    plan = {(r.owner, r.repo): r.action for r in C.fetch_plan(parsed, files, dt.date(2027, 1, 1)).collect()}
    assert plan == {("o", "a"): "skip", ("o", "b"): "fetch"}
    forced = C.fetch_plan(parsed, files, dt.date(2027, 1, 1), force=True).collect()
    assert {r.action for r in forced} == {"fetch"}
    only = C.fetch_plan(None, files, dt.date(2027, 1, 1), only="x/y/z").collect()
    assert [(r.owner, r.repo, r.action) for r in only] == [("x", "y/z", "fetch")]


def test_ingest_counters(spark):
    cat = spark.createDataFrame([(1, "https://github.com/o/a"), (2, "https://github.com/o/b"),
                                 (3, "https://github.com/o/b"), (4, "https://github.com/o/c")],
                                "line_no long, url string")
    parsed = C.parse_repo_urls(catalog_scan(cat))
    files = files_df(spark, [("extract_date=2027-01-01/owner=o/repo=c/o__c__x.json", "{}", "2027-01-02 00:00:00")])
    plan = C.fetch_plan(parsed, files, dt.date(2027, 1, 1))
    t = dt.datetime(2027, 1, 2, 3, 4, 5, 600000)
    outcomes = spark.createDataFrame(
        [(1, "o", "a", "2027-01-02", t, 200, None, json.dumps({"id": 1, "full_name": "o/a"})),
         (2, "o", "b", "2027-01-02", t, 404, "not found", None)],
        "attempt_id long, owner string, repo string, run_date string, requested_at timestamp_ntz, "
        "http_status int, error string, payload string")
    r = C.ingest_report(parsed, plan, outcomes).first()
    assert (r.total, r.saved, r.skipped, r.failed) == (4, 1, 3, 2)
    landed = C.land_payloads(C.saved_attempts(plan, outcomes), dt.date(2027, 1, 1)).first()
    assert landed.path == "extract_date=2027-01-01/owner=o/repo=a/o__a__20270102T030405Z.json"
    body = json.loads(landed.body)
    assert body["_meta"]["fetched_at"] == "2027-01-02T03:04:05Z" and body["data"] == {"id": 1, "full_name": "o/a"}


def _page(rid, run, q, page, per, status, items):
    body = None if items is None else json.dumps({"total_count": 9, "items": items})
    return (rid, run, q, page, per, status, body, dt.datetime(2027, 1, 1))


def test_search_paging_rules(spark):
    def u(n):
        return {"id": n, "html_url": f"https://github.com/o/r{n}"}

    rows = [_page(1, 1, "q", 1, 2, 200, [u(1), u(2)]),
            _page(2, 1, "q", 2, 2, 200, [u(3)]),             # short page: counted, then stop
            _page(3, 1, "q", 3, 2, 200, [u(4), u(5)]),       # after the stop: ignored
            _page(4, 1, "p", 1, 2, 403, None),               # failed first page
            _page(5, 1, "p", 2, 2, 200, [u(6), u(7)]),
            _page(6, 2, "q", 1, 2, 200, [{"id": 8}, u(9)]),  # item without a URL keeps its place
            _page(7, 2, "q", 2, 2, 200, [])]
    schema = ("response_id long, search_run long, query string, page int, per_page int, "
              "http_status int, body string, requested_at timestamp_ntz")
    hits = D.search_hits(spark.createDataFrame(rows, schema))
    got = sorted((r.response_id, r.pos, r.url[-2:]) for r in hits.collect())
    assert got == [(1, 0, "r1"), (1, 1, "r2"), (2, 0, "r3"), (6, 1, "r9")]
    found = D.distinct_hits(hits).orderBy("seen_order").collect()
    assert [r.seen_order for r in found] == [1, 2, 3, 4]


def test_read_catalog_csv_keeps_file_order(spark, tmp_path):
    from repolens.sources.catalog import read_catalog_csv
    lines = ["url", "https://github.com/o/b", "  https://github.com/o/a\t", "", "https://github.com/o/c"]
    path = tmp_path / "catalog.csv"
    path.write_bytes(("\r\n".join(lines[:3]) + "\n" + "\n".join(lines[3:]) + "\n").encode())
    got = [(r.line_no, r.url) for r in catalog_scan(read_catalog_csv(spark, str(path))).orderBy("line_no").collect()]
    # Blank lines are not data lines.
    assert got == [(1, "https://github.com/o/b"), (2, "https://github.com/o/a"), (3, "https://github.com/o/c")]
