"""Search for secrets in every version of every file, scanning each content once per rule.

Contents are addressed by their SHA-256.  A ledger in shared storage records which content was
scanned by which rule version and what was found.  An update scans only the pairs of content and
rule version that the ledger lacks, and findings are then joined back to every path that holds
the content.  A new version of one rule so costs one pass of that rule, and a new commit costs a
scan of its new contents only.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.llm.frames import stored, whole_text
from repolens.session import new_work_dir
from repolens.sources.files import exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``min_chars`` characters."""

    kind: str
    pattern: str
    min_chars: int = 0
    group: int = 0
    version: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         min_chars=12, group=2),
    # A run that is long enough is matched from its first character to its last, so asking for
    # the length in the pattern finds the same runs as filtering afterwards, and much faster.
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
)
BLOB = "blob string, kind string, version int"
FOUND = "blob string, kind string, version int, start long, stop long"


def _pieces(text: Column, rule: Rule) -> Column:
    """Per match of the rule: its place among the matches, the characters before it, its text."""
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.transform(F.split(text, rule.pattern, -1), lambda gap: F.length(gap))
    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits,
                       lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    numbered = F.transform(pairs, lambda pair, place: F.struct(
        F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), place.alias("place"),
        pair["gap"].alias("gap"), pair["hit"].alias("hit")))
    wanted = F.array_contains("kinds", rule.kind) & text.rlike(rule.pattern)
    return F.when(wanted, numbered).otherwise(F.array().cast(
        "array<struct<kind:string,version:int,place:int,gap:int,hit:string>>"))


def find_spans(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob, kind, version, start, stop`` of all matches in ``blobs`` (``blob, text, kinds``).

    Matches of a kind are leftmost and don't overlap; a match whose value is too short is
    dropped.  Positions count code points from 0, the stop is exclusive.
    """
    pieces = blobs.select("blob", F.explode(F.flatten(F.array(
        *[_pieces(F.col("text"), rule) for rule in rules]))).alias("m")).select("blob", "m.*")
    up_to = Window.partitionBy("blob", "kind").orderBy("place")
    length = F.length("hit")
    spans = pieces.withColumn("stop", F.sum(F.col("gap") + length).over(up_to))
    long_enough = reduce(lambda other, rule: F.when(
        F.col("kind") == rule.kind,
        F.length(F.regexp_extract("hit", rule.pattern, rule.group)) >= rule.min_chars)
        .otherwise(other), [r for r in rules if r.min_chars], F.lit(True))
    return (spans.where(long_enough)
            .select("blob", "kind", "version", (F.col("stop") - length).cast("long").alias("start"),
                    F.col("stop").cast("long")))


class SecretLedger:
    """The scanned pairs and their findings, as two tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str | None = None, rules: tuple[Rule, ...] = RULES):
        self.spark = spark
        self.folder = folder or new_work_dir(spark, "secret-ledger")
        self.rules = rules

    def _table(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        if exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def scanned(self) -> DataFrame:
        return self._table("scanned", BLOB)

    def findings(self) -> DataFrame:
        """Findings of the current rules.  An update that was cut off and run again may have
        written a finding twice, so repeats are removed."""
        current = [F.struct(F.lit(r.kind), F.lit(r.version)) for r in self.rules]
        return (self._table("findings", FOUND)
                .where(F.struct("kind", "version").isin(current)).distinct())

    def update(self, versions: DataFrame) -> DataFrame:
        """Scan what is new in ``versions`` (``path, text``); returns ``path, blob`` of all rows.

        The findings are written before the pairs they come from: an update that dies in between
        scans those contents again and loses nothing.
        """
        text = whole_text(versions["text"])
        paths = stored(versions.select("path", F.sha2(text, 256).alias("blob")), "blob-paths")
        rules = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))
                          for r in self.rules])
        unseen = (paths.groupBy("blob").agg(F.min("path").alias("path"))
                  .select("blob", "path", F.explode(rules).alias("rule")).select("blob", "path", "rule.*")
                  .join(self.scanned(), ["blob", "kind", "version"], "left_anti"))
        todo = stored(unseen.groupBy("blob", "path").agg(F.collect_set("kind").alias("kinds")),
                      "unseen-blobs")
        # One path stands for all copies of a content; rows that repeat it are cut to one.
        contents = versions.select("path", F.sha2(text, 256).alias("blob"), text.alias("text"))
        blobs = (contents.alias("c").join(todo.alias("t"), (F.col("c.blob") == F.col("t.blob"))
                                          & F.col("c.path").eqNullSafe(F.col("t.path")))
                 .select("c.blob", "c.text", "t.kinds"))
        find_spans(blobs, self.rules).distinct().write.mode("append").parquet(f"{self.folder}/findings")
        versions_of = F.create_map(*[F.lit(x) for r in self.rules for x in (r.kind, r.version)])
        (todo.select("blob", F.explode("kinds").alias("kind"))
         .select("blob", "kind", versions_of[F.col("kind")].alias("version"))
         .write.mode("append").parquet(f"{self.folder}/scanned"))
        return paths


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 ledger: SecretLedger | None = None) -> DataFrame:
    """All findings of each row of ``docs``: ``doc_id, found`` with an array of
    ``start, rank, kind, stop`` by start, then by the order of the rules (null: nothing found).

    Null texts count as empty.
    """
    ledger = ledger or SecretLedger(docs.sparkSession)
    paths = ledger.update(docs.select(docs[id_col].alias("path"), docs[text_col].alias("text")))
    ranks = F.create_map(*[F.lit(x) for i, r in enumerate(ledger.rules) for x in (r.kind, i)])
    found = ledger.findings().groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
        "start", ranks[F.col("kind")].alias("rank"), "kind", "stop"))).alias("found"))
    return paths.join(found, "blob", "left").select(F.col("path").alias("doc_id"), "found")
