"""Licence notices and texts in documents, by word-pair overlap with templates.

Lines, paragraphs and whole documents are compared with each template by the Dice
coefficient over word bigrams: twice the shared bigrams over all bigrams of both.
A coefficient of t needs sizes within a factor of (2 - t) / t of each other, so
most lines and paragraphs are ruled out by their word counts. Windows of each
template's own length, moved over the whole text, find the copies that other
text surrounds. All of it is DataFrame operations.
"""

from __future__ import annotations

from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Windows that start within a template's length; a full copy is at most half a step off.
STEPS = 16

#: Licences by identifier, as notices name them.
NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons Zero 1.0 Universal License"],
    "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0", "the Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "the Creative Commons "
                        "Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "the Creative Commons "
                        "Attribution-NonCommercial-NoDerivatives 4.0 International License"],
}
NOTICES = ["Licensed under {}", "Released under {}", "This work is licensed under {}"]


def _stored_texts(kind: str) -> dict[str, str]:
    """Texts of a folder of ``license_texts`` by licence."""
    folder = resources.files("churnwatch.llm").joinpath("license_texts", kind)
    return {file.name.removesuffix(".txt"): file.read_text("utf-8")
            for file in sorted(folder.iterdir(), key=lambda file: file.name)}


#: Full licence texts.
TEXTS = _stored_texts("full")
#: Notices that source files start with, in their usual and in a shorter form.
HEADERS = [_stored_texts("header"), _stored_texts("short_header")]


def default_templates(spark: SparkSession) -> DataFrame:
    """(license, text) rows: every notice for every name, file headers and full texts."""
    rows = [(key, notice.format(name)) for key, names in NAMES.items() for name in names
            for notice in NOTICES]
    rows += [row for texts in (*HEADERS, TEXTS) for row in texts.items()]
    return spark.createDataFrame(rows, "license string, text string")


def _plain(text: Column) -> Column:
    """Lower case, letters and digits only; line ends stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def _pairs(words: Column) -> Column:
    """Adjacent words, joined; repeats stay."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1)))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, "[ \n]+"), lambda word: word != "")


def find_licenses(docs: DataFrame, templates: DataFrame | None = None,
                  least: float = 0.8) -> DataFrame:
    """Best matching licence of each part of a document that matches one.

    Every row is a document of its own, whether its id is null, repeated or neither.
    Returns (doc_id, part, license, dice). ``part`` is a line, a paragraph between
    blank lines or the whole text, as a kind and a number from 0, or a window
    within the text, as ``words`` and the number of its first word; a text of one
    line that matches appears as all four. Equal coefficients go to the identifier that sorts
    first. Texts that are null or have fewer than two words match nothing.
    ``templates`` of (license, text) rows must be a small table: its bigrams are
    sent to every task.
    """
    spark = docs.sparkSession
    templates = templates if templates is not None else default_templates(spark)
    known = [(r["license"], r["words"]) for r in templates.where("text is not null").select(
        "license", _words(_plain(F.col("text"))).alias("words")).collect()]
    telling = _telling_words([words for _, words in known], least)
    sizes = sorted({len(words) - 1 for _, words in known if len(words) > 1})
    known = spark.createDataFrame(
        [(i, name, len(words) - 1, pair, there) for i, (name, words) in enumerate(known)
         for pair, there in Counter(map(" ".join, zip(words, words[1:]))).items()],
        "template int, license string, of int, pair string, there long")
    factor = (2 - least) / least

    def sized(part: Column) -> Column:
        """Whether some template is near enough in size to match."""
        n = F.size(part["words"]) - 1
        fits = F.lit(False)
        for low, high in _spans(sizes, factor):
            fits = fits | n.between(low, high)
        return fits

    text = _plain(F.coalesce("text", F.lit("")))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("plain"),
                       F.monotonically_increasing_id().alias("row"))
    rows = rows.where(F.arrays_overlap(_words(F.col("plain")), F.array(*map(F.lit, telling))
                                       .cast("array<string>")))

    def parts(kind: str, pieces: Column) -> Column:
        return F.transform(pieces, lambda piece, i: F.struct(
            F.concat(F.lit(f"{kind} "), i).alias("part"), _words(piece).alias("words")))

    every = F.concat(parts("line", F.split("plain", "\n")),
                     parts("paragraph", F.split("plain", "\n *\n")),
                     parts("text", F.array("plain")))
    units = (rows.select("doc_id", "row", F.explode(F.filter(every, sized)).alias("unit"))
             .select("doc_id", "row", "unit.part", F.size("unit.words").alias("n"),
                     F.explode(_pairs(F.col("unit.words"))).alias("pair")))
    shared = (units.join(F.broadcast(known), "pair")
              .where((F.col("n") - 1).between(F.col("of") / factor, F.col("of") * factor))
              .groupBy("doc_id", "row", "part", "n", "template", "license", "of", "pair", "there")
              .agg(F.count("*").alias("here")))
    dice = 2 * F.sum(F.least("here", "there")) / (F.col("n") - 1 + F.col("of"))
    scored = (shared.groupBy("doc_id", "row", "part", "n", "template", "license", "of")
              .agg(dice.alias("dice")).where(F.col("dice") >= least))
    best = F.max_by("license", F.struct("dice", F.col("template") * -1))
    whole = (scored.groupBy("doc_id", "row", "part")
             .agg(best.alias("license"), F.max("dice").alias("dice")).drop("row"))
    return whole.unionByName(_copies(rows, known, least))


def _telling_words(templates: list[list[str]], least: float) -> list[str]:
    """Words of which every text that matches a template has at least one.

    A match lacks at most a share of (2 - 2t) / (2 - t) of the template's bigrams.
    Words that take part in more of them than that cannot all be missing. Long
    words come first, then those of few long templates, as other texts seldom have them.
    """
    telling: set[str] = set()
    used = Counter(word for words in templates for word in set(words))
    common = Counter(word for words in templates if len(words) > 100 for word in set(words))
    for words in templates:
        spare = (len(words) - 1) * (2 - 2 * least) / (2 - least)
        pairs = list(zip(words, words[1:]))
        for word in sorted(set(words), key=lambda w: (
                w not in telling, -len(w), common[w], -used[w], w)):
            if sum(a in telling or b in telling for a, b in pairs) > spare:
                break
            telling.add(word)
    return sorted(telling)


def _copies(rows: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """Windows of a template's length that match it; of those that overlap, the best.

    Windows compete if they share more than a quarter of the longer one, so a
    short notice within a full licence text is reported beside it.
    """
    texts = rows.select("doc_id", "row", _words(F.col("plain")).alias("words"))
    key = ["doc_id", "row", "n", "template", "license", "of"]
    hits = (texts.select("doc_id", "row", (F.size("words") - 1).alias("n"),
                         F.posexplode(_pairs(F.col("words"))).alias("at", "pair"))
            .join(F.broadcast(known), "pair").groupBy(*key, "pair", "there")
            .agg(F.collect_list("at").alias("places")).groupBy(key)
            .agg(F.sum(F.least(F.size("places"), "there")).alias("shared"),
                 F.collect_list(F.struct("pair", "there", "places")).alias("hits"))
            .where(F.col("shared") >= F.col("of") * (least / (2 - least)) - 1e-6)
            .select(*key, F.inline("hits"))
            .select(*key, "pair", "there", F.explode("places").alias("at")))
    step = F.greatest(F.lit(1), F.floor(F.col("of") / STEPS)).cast("int")
    first = F.greatest(F.lit(0), F.floor((F.col("at") - F.col("of")) / step).cast("int") + 1)
    size = F.least("of", F.col("n") - F.col("start"))
    windows = (hits.select("*", F.explode(F.sequence(first, F.floor(F.col("at") / step).cast("int")))
                           .alias("turn")).withColumn("start", F.col("turn") * step)
               .groupBy(*key, "start", "pair", "there").agg(F.count("*").alias("here"))
               .groupBy(*key, "start").agg(F.sum(F.least("here", "there")).alias("shared"))
               .select("doc_id", "row", "template", "license", "start",
                       (F.col("start") + size).alias("end"),
                       (2 * F.col("shared") / (size + F.col("of"))).alias("dice"))
               .where(F.col("dice") >= least))
    # Windows on both sides of a gap never compete: each stretch without one is settled alone.
    order = Window.partitionBy("row").orderBy("start", "end", "template")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = windows.withColumn("gap", F.coalesce(F.col("start") >= before, F.lit(True)).cast("int"))
    stretches = stretches.withColumn("stretch", F.sum("gap").over(order))
    ranked = F.array_sort(F.collect_list(F.struct(
        (-F.col("dice")).alias("rank"), (F.col("start") - F.col("end")).alias("size"), "license",
        "start", "end")))

    def settle(kept: Column, window: Column) -> Column:
        def rivals(other: Column) -> Column:
            both = F.least(other["end"], window["end"]) - F.greatest(other["start"], window["start"])
            return both * -4 < F.least(other["size"], window["size"])

        return F.when(F.exists(kept, rivals), kept).otherwise(
            F.concat(kept, F.array(window)))

    none = "array<struct<rank: double, size: int, license: string, start: int, end: int>>"
    return (stretches.groupBy("doc_id", "row", "stretch").agg(ranked.alias("ranked"))
            .select("doc_id", F.inline(F.aggregate("ranked", F.array().cast(none), settle)))
            .select("doc_id", F.concat(F.lit("words "), "start").alias("part"), "license",
                    (-F.col("rank")).alias("dice")))


def _spans(sizes: list[int], factor: float) -> list[tuple[float, float]]:
    """Ranges of sizes within ``factor`` of a template's, overlapping ones joined."""
    spans: list[list[float]] = []
    for size in sizes:
        low, high = size / factor, size * factor
        if spans and low <= spans[-1][1]:
            spans[-1][1] = high
        else:
            spans.append([low, high])
    return [(low, high) for low, high in spans]
