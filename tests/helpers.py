"""Test helpers: building snapshot files and comparing result sets."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from repolens import schemas as S


def envelope(owner: str, repo: str, fetched_at, data: dict | None = None, entity: str = "repository",
             drop_meta: tuple = ()) -> str:
    """An indented snapshot body with the given meta fields and repository object."""
    meta = {"entity": entity, "owner": owner, "repo": repo, "full_name": f"{owner}/{repo}",
            "run_date": "2026-03-01", "fetched_at": fetched_at}
    for k in drop_meta:
        meta.pop(k, None)
    body = {"id": 1, "name": repo, "full_name": f"{owner}/{repo}", "stargazers_count": 1,
            "forks_count": 0, "watchers_count": 1, "topics": [], "language": "Python",
            "owner": {"login": owner, "id": 9, "type": "User", "site_admin": False}}
    body.update(data or {})
    return json.dumps({"_meta": meta, "data": body}, indent=2)


def files_df(spark, rows):
    """``snapshot_files`` rows ``(path, body, landed_at)``; ``landed_at`` as text or datetime."""
    out = []
    for path, body, landed in rows:
        if isinstance(landed, str):
            landed = dt.datetime.fromisoformat(landed)
        out.append((path, body, landed))
    return spark.createDataFrame(out, S.SNAPSHOT_FILES_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo:
        return v.replace(tzinfo=None)
    return v


def rows_of(seq):
    return sorted((tuple(norm(x) for x in r) for r in seq), key=lambda r: tuple((x is None, str(x)) for x in r))
