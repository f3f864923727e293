"""Column expressions of the domain: time parsing, day counts, scores and buckets.

Each function returns a ``Column`` built only from JVM-side Spark functions, so the expressions
stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from repolens.settings import (FRESHNESS_ACTIVE_DAYS, FRESHNESS_STALE_DAYS, FRESHNESS_WARM_DAYS,
                               POPULARITY_WEIGHTS)

__all__ = [
    "ISO_DATETIME", "parse_utc_timestamp", "days_since", "popularity_score", "maturity_score",
    "freshness_bucket", "language_bucket", "owner_group", "strip_unicode_space", "round_half_even",
    "iso_utc_text", "lit_date", "lit_timestamp", "is_active", "is_stale",
]

# An ISO-8601 date-time: date, 'T' or space, hours and minutes, optional seconds and fraction,
# then 'Z', a numeric offset, or nothing (meaning UTC).
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

# White space stripped from catalog values: Unicode white space plus the ASCII separators.
_SPACE_CLASS = r"[\s\x1c-\x1f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def lit_date(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def lit_timestamp(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def parse_utc_timestamp(text: Column) -> Column:
    """ISO-8601 date-time text to a UTC ``timestamp_ntz``; NULL when the text is not one.

    An offset is applied (``+02:00`` shifts to UTC); text without one is read as UTC.  Needs a
    UTC session time zone, which every job sets.
    """
    with_seconds = F.regexp_replace(text, r"^(.{10}[T ]\d{2}:\d{2})(?!:)", "$1:00")
    return F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(with_seconds)).cast("timestamp_ntz")


def days_since(ts: Column, as_of: dt.date) -> Column:
    """Whole days from the UTC calendar date of ``ts`` to ``as_of``; NULL for NULL."""
    return F.datediff(lit_date(as_of), F.to_date(ts))


def is_active(pushed_at: Column, as_of: dt.date) -> Column:
    """Pushed within 30 days of ``as_of`` (future pushes count); never NULL."""
    return F.coalesce(days_since(pushed_at, as_of) <= FRESHNESS_ACTIVE_DAYS, F.lit(False))


def is_stale(pushed_at: Column, as_of: dt.date) -> Column:
    """Last push more than 90 days before ``as_of``; never NULL."""
    return F.coalesce(days_since(pushed_at, as_of) > FRESHNESS_WARM_DAYS, F.lit(False))


def round_half_even(x: Column, places: int = 4) -> Column:
    """Round a double to ``places`` decimals with ties to even, on the binary value."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def popularity_score(stars: Column, forks: Column, watchers: Column) -> Column:
    """0.6 ln(1+stars) + 0.3 ln(1+forks) + 0.1 ln(1+watchers), rounded to 4 places."""
    ws, wf, ww = POPULARITY_WEIGHTS
    raw = (F.lit(ws) * F.log(F.lit(1) + stars) + F.lit(wf) * F.log(F.lit(1) + forks)
           + F.lit(ww) * F.log(F.lit(1) + watchers))
    return round_half_even(raw, 4)


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def maturity_score() -> Column:
    """0..7: one point per present signal, minus two each for archived and disabled."""
    c, flag = F.col, _flag
    points = (flag(c("license_name") != "") + flag(c("homepage") != "") + flag(c("has_issues"))
              + flag(c("has_discussions")) + flag(c("has_wiki")) + flag(c("has_pages"))
              + flag(c("allow_forking")) - 2 * flag(c("archived")) - 2 * flag(c("disabled")))
    return F.greatest(F.lit(0), points).cast("int")


def freshness_bucket(days_since_push: Column) -> Column:
    return (F.when(days_since_push.isNull(), "unknown")
            .when(days_since_push <= FRESHNESS_ACTIVE_DAYS, "active")
            .when(days_since_push <= FRESHNESS_WARM_DAYS, "warm")
            .when(days_since_push <= FRESHNESS_STALE_DAYS, "stale")
            .otherwise("cold"))


def language_bucket(language: Column) -> Column:
    """An empty language is reported as 'Unknown'; other values are kept exactly."""
    return F.when(F.coalesce(language, F.lit("")) == "", F.lit("Unknown")).otherwise(language)


def owner_group(organization_login: Column, owner_login: Column) -> Column:
    """The organization when there is one, else the owning account."""
    return F.when(organization_login.isNotNull() & (organization_login != ""),
                  organization_login).otherwise(owner_login)


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF, Unicode spaces)."""
    return F.regexp_replace(text, rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$", "")


def iso_utc_text(ts: Column) -> Column:
    """UTC timestamp as 'YYYY-MM-DDTHH:MM:SS[.ffffff]Z', with a fraction only when non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), F.lit(None)).otherwise(
        F.concat(whole, F.when(micros == "000000", F.lit("")).otherwise(F.concat(F.lit("."), micros)),
                 F.lit("Z")))
