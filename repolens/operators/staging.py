"""Staging of raw snapshot files into typed history rows.

The body of each file is parsed once with ``from_json`` and a declared schema (Jackson, on the
executors).  A file is kept when its body is one JSON object whose ``_meta.entity`` is exactly
``repository`` and whose ``_meta.fetched_at`` is an ISO-8601 date-time; every other file is
reported with the first reason that applies.  Missing values get the defaults of the history
columns: ``''`` for text (except ``license_url``, NULL only for an explicit JSON null), ``0`` for
counts and ids, ``false`` for flags and an empty topic list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens import schemas as S
from repolens.functions.columns import parse_utc_timestamp

REASON = "reject_reason"
INVALID_JSON, NOT_REPOSITORY, NO_FETCH_TIME = "invalid_json", "not_repository", "no_fetch_time"


_END = "_end"


def one_object(body: Column, schema: T.StructType) -> Column:
    """``body`` parsed as a list of the objects in it; use it with ``is_one_object``.

    The list ends with an object of our own that holds the length of ``body``.  It's only reached if the body
    before it is whole, so text after the object, a second object or a cut-off one is noticed.  Fields of a wrong
    type read as null.
    """
    marked = T.StructType([*schema.fields, T.StructField(_END, T.LongType())])
    end = F.concat(F.lit(f',{{"{_END}":'), F.length(body).cast("string"), F.lit("}]"))
    return F.from_json(F.concat(F.lit("["), body, end), T.ArrayType(marked))


def is_one_object(parsed: Column, body: Column) -> Column:
    return F.coalesce((F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull()
                      & (F.get(parsed, F.lit(1))[_END] == F.length(body)), F.lit(False))


def parse_envelopes(files: DataFrame, full: bool = False, added: dict | None = None,
                    columns: list[str] | None = None) -> DataFrame:
    """Parse file bodies: adds ``env`` (the parsed envelope) and ``reject_reason``.

    ``columns`` limits the parsed ``data`` fields to those the named history columns need.
    """
    parsed = one_object(F.col("body"), S.envelope_schema(full, added, columns))
    # The parse sits inside a one-row generator: filters on its fields stay above it, so
    # Catalyst cannot push them down and inline ``from_json`` once per referenced field.
    others = [c for c in files.columns]
    df = (files.select(*others, F.inline(F.array(F.struct(parsed.alias("envs")))))
          .withColumn("env", F.get("envs", F.lit(0))))
    fetched = parse_utc_timestamp(F.col("env._meta.fetched_at"))
    reason = (F.when(~is_one_object(F.col("envs"), F.col("body")), F.lit(INVALID_JSON))
              .when(~F.coalesce(F.col("env._meta.entity") == "repository", F.lit(False)),
                    F.lit(NOT_REPOSITORY))
              .when(fetched.isNull(), F.lit(NO_FETCH_TIME)))
    return df.withColumn("fetched_at_parsed", fetched).withColumn(REASON, reason)


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _count(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("long"))


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _default(dtype) -> Column:
    name = dtype.typeName()
    if name in ("long", "integer", "double"):
        return F.lit(0).cast(dtype)
    if name == "boolean":
        return F.lit(False)
    if name == "string":
        return F.lit("")
    return F.lit(None).cast(dtype)


def _history_columns(columns: list[str] | None = None) -> list[Column]:
    meta, data = "env._meta", "env.data"
    lic = F.col(f"{data}.license")
    cols = {
        "meta_snapshot_month": F.trunc("fetched_at_parsed", "month"),
        "meta_fetched_at": F.col("fetched_at_parsed"),
        "license_key": _text(lic["key"]),
        "license_name": _text(lic["name"]),
        "license_spdx_id": _text(lic["spdx_id"]),
        "license_url": F.when(F.coalesce(F.map_contains_key(lic, "url"), F.lit(False)), lic["url"])
                        .otherwise(F.lit("")),
        "topics": F.coalesce(F.col(f"{data}.topics"), F.array().cast(S.TOPICS)),
    }
    for name in ["entity", "owner", "repo", "full_name", "run_date"]:
        cols[f"meta_{name}"] = _text(F.col(f"{meta}.{name}"))
    for prefix in ["owner", "organization"]:
        for f in ["login", "type", "html_url"]:
            cols[f"{prefix}_{f}"] = _text(F.col(f"{data}.{prefix}.{f}"))
        cols[f"{prefix}_id"] = _count(F.col(f"{data}.{prefix}.id"))
        cols[f"{prefix}_site_admin"] = _flag(F.col(f"{data}.{prefix}.site_admin"))
    out = []
    wanted = None if columns is None else set(columns) | set(S.HISTORY_CORE)
    for name, dtype in S.HISTORY_FIELDS:
        if wanted is not None and name not in wanted:
            continue
        if name in cols:
            expr = cols[name]
        elif name in S.DATA_TIMES:
            expr = parse_utc_timestamp(F.col(f"{data}.{name}"))
        elif dtype == S.LONG:
            expr = _count(F.col(f"{data}.{name}"))
        elif dtype == S.BOOL:
            expr = _flag(F.col(f"{data}.{name}"))
        else:
            expr = _text(F.col(f"{data}.{name}"))
        out.append(expr.cast(dtype).alias(name))
    return out


def stage(files: DataFrame, keep_lineage: bool = False, added: dict | None = None,
          columns: list[str] | None = None) -> DataFrame:
    """Typed 54-column snapshot rows of the valid files; repeats stay repeated.

    ``keep_lineage`` adds ``source_path`` and ``landed_at``.  ``added`` maps further fields of
    the ``data`` object to their types; they follow the 54 columns, with their type's default
    when absent.  ``columns`` keeps only those history columns (plus key, name and fetch
    time) and parses only the JSON fields they need.
    """
    added = added or {}
    df = parse_envelopes(files, added=added, columns=columns).where(F.col(REASON).isNull())
    cols = _history_columns(columns)
    for name, dtype in added.items():
        cols.append(F.coalesce(F.col(f"env.data.{name}").cast(dtype), _default(dtype)).alias(name))
    if keep_lineage:
        cols += [F.col("path").alias(S.SOURCE_PATH), F.col("landed_at")]
    return df.select(*cols)


def rejects(files: DataFrame) -> DataFrame:
    """Files that staging drops, with the first reason that applies."""
    return (parse_envelopes(files, columns=[]).where(F.col(REASON).isNotNull())
            .select("path", "landed_at", F.col(REASON).alias("reason")))


def normalize(files: DataFrame) -> DataFrame:
    """Flatten every envelope into the 135-column normalized view (no filtering).

    Six meta columns (``meta_fetched_at`` parsed), 86 repository columns (the owner, license,
    custom properties and organization objects also as raw JSON text), 19 owner columns, 5
    license columns and 19 organization columns, with the same defaults as staging.
    """
    df = parse_envelopes(files, full=True)
    meta, data = "env._meta", "env.data"
    cols: list[Column] = []
    for name in S.META_STRINGS:
        if name == "fetched_at":
            cols.append(F.col("fetched_at_parsed").alias("meta_fetched_at"))
        else:
            cols.append(_text(F.col(f"{meta}.{name}")).alias(f"meta_{name}"))
    for name in S.DATA_LONGS:
        cols.append(_count(F.col(f"{data}.{name}")).alias(name))
    for name in S.DATA_BOOLS:
        cols.append(_flag(F.col(f"{data}.{name}")).alias(name))
    for name in S.DATA_TIMES:
        cols.append(parse_utc_timestamp(F.col(f"{data}.{name}")).alias(name))
    cols.append(F.coalesce(F.col(f"{data}.topics"), F.array().cast(S.TOPICS)).alias("topics"))
    for name in S.DATA_STRINGS:
        cols.append(_text(F.col(f"{data}.{name}")).alias(name))
    for name in S.DATA_NULLABLE_STRINGS:
        # Null only for an explicit JSON null; an absent field is empty text.
        absent = ~F.coalesce(F.array_contains(F.json_object_keys(F.get_json_object("body", "$.data")), name),
                             F.lit(False))
        cols.append(F.when(absent, F.lit("")).otherwise(F.col(f"{data}.{name}")).alias(name))
    for name in S.DATA_RAW_OBJECTS:
        # The object as received, with keys that no column has and with nulls.
        cols.append(F.coalesce(F.get_json_object("body", f"$.data.{name}"), F.lit("")).alias(f"{name}_json"))
    for prefix in ["owner", "organization"]:
        for name in S.ACCOUNT_LONGS:
            cols.append(_count(F.col(f"{data}.{prefix}.{name}")).alias(f"{prefix}_{name}"))
        for name in S.ACCOUNT_BOOLS:
            cols.append(_flag(F.col(f"{data}.{prefix}.{name}")).alias(f"{prefix}_{name}"))
        for name in S.ACCOUNT_STRINGS:
            cols.append(_text(F.col(f"{data}.{prefix}.{name}")).alias(f"{prefix}_{name}"))
    lic = F.col(f"{data}.license")
    for name in S.LICENSE_STRINGS:
        if name == "url":
            cols.append(F.when(F.coalesce(F.map_contains_key(lic, "url"), F.lit(False)), lic["url"])
                        .otherwise(F.lit("")).alias("license_url"))
        else:
            cols.append(_text(lic[name]).alias(f"license_{name}"))
    return df.select(*cols)
