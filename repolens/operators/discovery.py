"""Discovery of new repositories from stored search responses and candidate READMEs.

Search responses are paged per ``(search_run, query)``.  A page is terminal when it failed,
is not a JSON object, has no items, or holds fewer items than requested; pages after the first
terminal page are ignored, and a short page's items still count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens.functions.columns import strip_unicode_space
from repolens.operators.catalog import VALID, with_repository
from repolens.operators.ordering import number_rows
from repolens.operators.staging import is_one_object, one_object

SEARCH_BODY_SCHEMA = T.StructType([
    T.StructField("total_count", T.LongType()),
    T.StructField("incomplete_results", T.BooleanType()),
    T.StructField("items", T.ArrayType(T.StructType([T.StructField("html_url", T.StringType())]))),
])


def search_hits(responses: DataFrame) -> DataFrame:
    """One row per counted item with a non-empty ``html_url``: response, page, position, url."""
    # The one-row generator keeps the parse from being repeated for each field that is read.
    parsed = one_object(F.col("body"), SEARCH_BODY_SCHEMA)
    pages = (responses.select("*", F.inline(F.array(F.struct(parsed.alias("_bodies")))))
             .withColumn("_b", F.get("_bodies", F.lit(0))))
    n_items = F.coalesce(F.size("_b.items"), F.lit(-1))
    ok = (F.coalesce(F.col("http_status") == 200, F.lit(False))
          & is_one_object(F.col("_bodies"), F.col("body")))
    pages = pages.withColumn("_counts", ok & (n_items > 0)).withColumn(
        "_terminal", ~F.col("_counts") | (n_items < F.col("per_page")))
    place = F.struct("page", "response_id")
    stop = F.min(F.when(F.col("_terminal"), place)).over(Window.partitionBy("search_run", "query"))
    kept = (pages.withColumn("_stop", stop)
            .where(F.col("_stop").isNull() | (place <= F.col("_stop"))).where("_counts"))
    items = kept.select("response_id", "search_run", "query", "page",
                        F.posexplode("_b.items").alias("pos", "item"))
    return (items.where(F.col("item.html_url").isNotNull() & (F.col("item.html_url") != ""))
            .select("response_id", "search_run", "query", "page", F.col("pos").cast("int"),
                    F.col("item.html_url").alias("url")))


def distinct_hits(hits: DataFrame) -> DataFrame:
    """Distinct URLs with their earliest hit (response id, then position) and seen order."""
    first = (hits.groupBy("url")
             .agg(F.min(F.struct("response_id", "pos")).alias("_f"))
             .select("url", F.col("_f.response_id").alias("first_response_id"),
                     F.col("_f.pos").alias("first_pos")))
    return number_rows(first, [F.col("first_response_id").asc(), F.col("first_pos").asc()],
                       "seen_order")


def new_urls(found: DataFrame, catalog_urls: DataFrame) -> DataFrame:
    """Found URLs equal to no catalog value (exact string match)."""
    return found.join(catalog_urls.select("url").distinct(), "url", "left_anti")


def merged_catalog(catalog_urls: DataFrame, added: DataFrame) -> DataFrame:
    """Existing entries in line order, then added URLs in first-seen order, numbered from 1."""
    existing = catalog_urls.select("url", F.lit("existing").alias("origin"),
                                   F.lit(0).alias("_grp"), F.col("line_no").alias("_k"))
    new = added.select("url", F.lit("added").alias("origin"), F.lit(1).alias("_grp"),
                       F.col("seen_order").alias("_k"))
    both = existing.unionByName(new)
    numbered = number_rows(both, [F.col("_grp").asc(), F.col("_k").asc()], "entry_no")
    return numbered.select("entry_no", "url", "origin")


def discovery_filter(candidates: DataFrame, phrase: str, as_of: dt.date, k: int,
                     window_days: int = 365) -> DataFrame:
    """The ``k`` most recently updated qualifying candidates, numbered by ``pick_rank``.

    Qualifying: README contains the phrase ignoring case, not archived, not a fork, pushed on
    or after ``as_of`` minus ``window_days``.  A repository listed under several ids keeps its
    newest qualifying row (then the smallest id).
    """
    since = F.date_sub(F.lit(as_of).cast("date"), window_days)
    q = candidates.where(
        F.col("readme").isNotNull() & F.lower(F.col("readme")).contains(phrase.lower())
        & ~F.col("archived") & ~F.col("fork")
        & F.col("pushed_at").isNotNull() & (F.to_date("pushed_at") >= since))
    w = Window.partitionBy("full_name").orderBy(F.col("updated_at").desc(), F.col("candidate_id").asc())
    one = q.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    order = [F.col("updated_at").desc(), F.col("full_name").asc()]
    top = one.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("pick_rank"), "full_name",
                      "html_url", "updated_at", "stargazers_count")


def search_query(query: Column) -> Column:
    """The query without its ' pushed:>=' date, which moves with every run."""
    return F.substring_index(query, " pushed:>=", 1)


def discovery_yield(responses: DataFrame, hits: DataFrame, current: DataFrame) -> DataFrame:
    """What each search query brings: runs, distinct URLs, those that no other query found, and how many of its
    repositories are in the current state, with their stars."""
    query = search_query(F.col("query")).alias("search_query")
    runs = responses.groupBy(query).agg(F.count_distinct("search_run").alias("run_count"))
    found = hits.select(query, "url").distinct().withColumn(
        "_queries", F.count(F.lit(1)).over(Window.partitionBy("url")))
    counts = found.groupBy("search_query").agg(F.count(F.lit(1)).alias("found_count"),
                                               F.count_if(F.col("_queries") == 1).alias("only_here_count"))
    names = (with_repository(found.select("search_query", strip_unicode_space(F.col("url")).alias("url")))
             .where(F.col("status") == VALID)
             .select("search_query", F.concat_ws("/", "owner", "repo").alias("meta_full_name")).distinct())
    tracked = (names.join(current.select("meta_full_name", "stargazers_count"), "meta_full_name").groupBy("search_query")
               .agg(F.count(F.lit(1)).alias("tracked_count"), F.sum("stargazers_count").alias("tracked_stars")))
    return (runs.join(counts, "search_query", "left").join(tracked, "search_query", "left").fillna(0)
            .select("search_query", "run_count", "found_count", "only_here_count", "tracked_count", "tracked_stars"))


def discovery_report(found: DataFrame, added: DataFrame) -> DataFrame:
    """One row: URLs found, added to the catalog, and already present."""
    f = found.agg(F.count(F.lit(1)).alias("found"))
    n_added = added.agg(F.count(F.lit(1))).scalar()
    return f.select("found", n_added.alias("added")).select(
        F.col("found").cast("long"), F.col("added").cast("long"),
                                 (F.col("found") - F.col("added")).cast("long").alias("existed"))
