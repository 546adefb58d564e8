"""Secret scans over every version of every file, each content scanned once.

A ledger holds, per content hash, the rule versions it has been scanned with and
what they found. A scan reads only contents with a rule version that the ledger
lacks, adds what it finds, and joins the findings back to all paths that hold
the content. All of it is DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwatch.session import workspace

SPANS = "array<struct<start: int, place: int, end: int, kind: string>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``group`` of the pattern must have ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def tag(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
         r"([A-Za-z0-9+/_.=-]+)", group=2, least=6),
    Rule("access", "AKIA[A-Z0-9]+", least=20),
    Rule("hex", "[0-9a-f]+", least=24),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def find_spans(text: Column, rule: Rule, place: int) -> Column:
    """Where a rule matches: leftmost matches first, positions in code points.

    The text between the matches and the matches themselves add up to the
    positions. Texts without a long enough match are told apart by one search.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"))
    none = F.array().cast(SPANS)

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        long_enough = F.length(part["secret"]) >= rule.least
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(
            seen["spans"], F.array(span).cast(SPANS))).otherwise(seen["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
                        lambda seen: seen["spans"])
    # A run of single characters is long enough where so many of them follow each other.
    probe = f"{rule.pattern[:-1]}{{{rule.least},}}" if rule.pattern == "[0-9a-f]+" else rule.pattern
    return F.when(text.rlike(probe), found).otherwise(none)


def scan_versions(versions: DataFrame, ledger: str | None = None,
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in each (path, version, content) row: (path, version, blob, spans).

    Null names and repeated rows are reported like any other. ``ledger`` is a folder that
    keeps what earlier scans found; without one, every content is new. Null
    content counts as empty. ``spans`` lists (start, place of the rule, end,
    kind) in that order, ends exclusive, empty where nothing was found.
    """
    spark = versions.sparkSession
    folder = workspace(spark, "secrets")
    ledger = ledger or f"{folder}/ledger"
    text = F.coalesce("content", F.lit(""))
    rows = versions.select("path", "version", F.sha2(text, 256).alias("blob"))
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    schema = f"blob string, found map<string, {SPANS}>"
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)
    tags = F.array(*[F.lit(rule.tag) for rule in rules])
    known = spark.read.schema(schema).parquet(ledger).groupBy("blob").agg(
        F.flatten(F.collect_list(F.map_keys("found"))).alias("seen"))
    # One row stands for all that hold the same content; the others need no text.
    blobs = rows.groupBy("blob").agg(F.min(F.struct("path", "version")).alias("at"))
    due = blobs.join(known, "blob", "left").select(
        "at.path", "at.version", "blob",
        F.array_except(tags, F.coalesce("seen", F.array().cast("array<string>"))).alias("due"))
    due.where(F.size("due") > 0).write.parquet(f"{folder}/due")
    # Paths and versions can be null, and rows can repeat: one text per content is left.
    texts = versions.select("path", "version", text.alias("text"), F.sha2(text, 256).alias("blob"))
    wanted = spark.read.parquet(f"{folder}/due")
    texts = (texts.join(wanted, (texts["blob"] == wanted["blob"])
                        & texts["path"].eqNullSafe(wanted["path"])
                        & texts["version"].eqNullSafe(wanted["version"]))
             .select(wanted["blob"], "text", "due").dropDuplicates(["blob"]))
    scans = F.array(*[F.struct(
        F.lit(rule.tag).alias("tag"),
        F.when(F.array_contains("due", rule.tag), find_spans(F.col("text"), rule, place))
        .alias("spans")) for place, rule in enumerate(rules)])
    texts.select("blob", F.map_from_entries(F.filter(
        scans, lambda scan: scan["spans"].isNotNull())).alias("found")).write.mode(
        "append").parquet(ledger)

    current = F.flatten(F.map_values(F.map_filter(
        "found", lambda tag, _: tag.isin([rule.tag for rule in rules]))))
    findings = (spark.read.schema(schema).parquet(ledger).select("blob", current.alias("spans"))
                .where(F.size("spans") > 0).groupBy("blob")
                .agg(F.flatten(F.collect_list("spans")).alias("spans")))
    return rows.join(findings, "blob", "left").select(
        "path", "version", "blob",
        F.array_sort(F.coalesce("spans", F.array().cast(SPANS))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
