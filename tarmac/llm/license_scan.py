"""Find licence texts and notices anywhere in documents by the overlap of their word pairs.

Texts are lower-cased and reduced to letters and digits, so line breaks and comment
marks do not matter.  Passages of a text are compared with each known licence text by
the Dice coefficient of their sets of neighbouring word pairs: twice the shared pairs
over the sum of both sizes.  The best passage for a licence text begins and ends with a
shared pair, as other pairs at its ends only lower the coefficient.  So all passages
that begin and end so are compared, up to t / (2 - t) times longer than the licence text
for a coefficient of t.

Two facts keep this cheap.  A coefficient of t needs a share of t / (2 - t) of the licence text's
pairs, so a text that has none of a somewhat larger rest of them cannot match; and
passages only begin where enough shared pairs follow.

Everything is built from Spark's own functions, within the scan of the table:
nothing is shuffled, and a document never meets another.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.license_texts import TEMPLATES
from tarmac.sources.tables import read_table

_OTHER = r"[^\p{L}\p{N}]+"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pairs(words: Column) -> Column:
    """All pairs of neighbouring words in order; empty for fewer than two words."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat_ws(" ", a, b))


def word_pairs(text: Column) -> Column:
    """All pairs of neighbouring words of a normalised text in order."""
    return _once(F.split(F.trim(F.regexp_replace(F.lower(text), _OTHER, " ")), " "), _pairs)


def _words(text: Column) -> Column:
    """All words with what follows them in their line, and the line's number from 1."""
    return F.flatten(F.transform(F.split(text, r"(?<=\n)"), lambda line, i: F.transform(
        F.regexp_extract_all(line, F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0)), lambda w: F.struct((i + 1).alias("line"), w.alias("written")))))


def _known_texts(spark: SparkSession, templates: list[tuple[str, str]], share: float) -> tuple[list[str], list[tuple], list[str]]:
    """Names, what passages are compared with, and pairs of which every match has one.

    A passage must have one of the pairs that the fewest licences use, since notices of all licences
    share wording such as "this project is licensed under the terms of the".
    """
    rows = spark.createDataFrame(templates, "license string, text string").select("license", word_pairs(F.col("text")).alias("pairs"))
    # Some hundred rows of fixed size, used as a constant of the plan.
    known = sorted((r.license, r.pairs) for r in rows.collect() if r.pairs)
    users = defaultdict(set)
    for name, pairs in known:
        for pair in pairs:
            users[pair].add(name)
    texts, needed = [], set()
    for i, (_, pairs) in enumerate(known):
        distinct = sorted(set(pairs), key=lambda p: (-len(p), p))
        least = math.ceil(len(distinct) * share - 1e-9)
        fewest = min(len(users[p]) for p in distinct)
        texts.append((-i, distinct, [p for p in distinct if len(users[p]) == fewest], least, math.ceil(len(pairs) / share)))
        # A match lacks too few pairs to lack all of these; long words are rare in other texts.
        needed.update(distinct[: len(distinct) - least + 1])
    return [name for name, _ in known], texts, sorted(needed)


def _best_from(start: Column, pairs: Column, text: Column) -> Column:
    """The passage from a given pair on that is closest to a licence text; null if none has a pair that marks the licence."""
    def best(span: Column, distinct: Column) -> Column:
        # The first n distinct pairs are a passage's set, and the j-th shared one among them makes j shared pairs.
        places = F.transform(distinct, lambda p, i: F.when(F.array_contains(text["pairs"], p), i + 1))
        marked = F.array_min(F.transform(distinct, lambda p, i: F.when(F.array_contains(text["marks"], p), i + 1)))
        ends = F.transform(F.filter(places, lambda n: n.isNotNull()), lambda n, j: F.struct(
            (2 * (j + 1) / (n + F.size(text["pairs"]))).alias("similarity"), (j + 1).alias("shared"), n.alias("n")))
        return _once(marked, lambda m: _once(F.array_max(F.filter(ends, lambda e: e["n"] >= m)), lambda e: F.when(e.isNotNull(), F.struct(
            (3 * e["shared"] - e["n"] - F.size(text["pairs"])).alias("weight"), e["similarity"].alias("similarity"), text["order"].alias("order"), (-start).alias("before"),
            (start + F.array_position(span, F.get(distinct, e["n"] - 1)).cast("int") - 1).alias("last")))))
    return _once(F.slice(pairs, start + 1, text["span"]), lambda span: _once(F.array_distinct(span), lambda distinct: best(span, distinct)))


def _matches(pairs: Column, texts: Column, least: float) -> Column:
    """Passages that are close enough to a licence text; of overlapping ones that with most shared pairs beyond those not shared."""
    def of_text(text: Column, hits: Column) -> Column:
        def starts(places: Column) -> Column:
            return F.filter(places, lambda p, k: F.get(places, k + text["least"] - 1) - p < text["span"])
        places = F.transform(F.filter(hits, lambda h: F.array_contains(text["pairs"], h["pair"])), lambda h: h["place"])
        return F.filter(F.transform(_once(places, starts), lambda s: _best_from(s, pairs, text)), lambda m: m["similarity"] >= least)

    def of_all(present: Column) -> Column:
        hits = F.filter(F.transform(pairs, lambda p, i: F.struct(i.alias("place"), p.alias("pair"))), lambda h: F.array_contains(present, h["pair"]))
        likely = F.filter(texts, lambda t: F.size(F.array_intersect(t["pairs"], present)) >= t["least"])
        return _once(hits, lambda h: F.flatten(F.transform(likely, lambda t: of_text(t, h))))

    def apart(found: Column) -> Column:
        return F.aggregate(found, F.slice(found, 1, 0), lambda kept, m: F.when(
            F.exists(kept, lambda k: (-k["before"] <= m["last"]) & (-m["before"] <= k["last"])), kept).otherwise(F.concat(kept, F.array(m))))

    known = F.array_distinct(F.flatten(F.transform(texts, lambda t: t["pairs"])))
    return _once(F.sort_array(_once(F.array_intersect(pairs, known), of_all), asc=False), apart)


def scan_licenses(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages whose Dice coefficient with a licence text is at least ``least`` (above 0).

    Returns one row per passage: the document's id, ``line`` (from 1; null for a
    passage over several lines), ``license`` (of the closest text; of equally close ones the first
    by name), ``similarity`` and the ``passage`` itself, without marks before the first word of a line.
    Passages do not overlap.  Null and empty texts and those of fewer than two words have no
    findings.  Other columns are ignored; repeated rows are reported each.
    """
    names, known, needed = _known_texts(documents.sparkSession, templates, least / (2 - least))
    texts = F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in zip(("order", "pairs", "marks", "least", "span"), text, strict=True))) for text in known))
    likely = documents.where(F.arrays_overlap(word_pairs(F.col(text_column)), F.lit(needed)))
    words = likely.select(F.col(id_column), F.explode(F.array(_words(F.col(text_column)))).alias("words"))
    pairs = _pairs(F.transform("words", lambda w: F.regexp_replace(F.lower(w["written"]), _OTHER, "")))
    found = words.select(id_column, "words", F.explode(_once(pairs, lambda p: _matches(p, texts, least))).alias("match"))
    passages = found.select(id_column, "match", F.explode(F.array(F.slice("words", 1 - F.col("match.before"), F.col("match.last") + F.col("match.before") + 2))).alias("part"))
    line = F.col("part")[0]["line"]
    return passages.select(
        id_column, F.when(line == F.element_at("part", -1)["line"], line).alias("line"), F.get(F.array(*map(F.lit, names)), -F.col("match.order")).alias("license"),
        "match.similarity", F.regexp_replace(F.array_join(F.transform("part", lambda w: w["written"]), ""), r"\s+$", "").alias("passage"))


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and texts in all ``documents``."""
    return scan_licenses(read_table(spark, folder, "documents"))
