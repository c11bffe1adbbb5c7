"""Personal data: known formats, and contexts learnt from them that show further identifiers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.joins import blocked_filter, spread_join, with_possible
from shelfsync.llm.spans import SPAN, find_spans, in_order, no_spans, only
from shelfsync.session import materialize

BASE_KINDS = ("email", "ip", "card", "phone")
_LOCAL = "A-Za-z0-9._%+-"
# A match can only begin where a run of its first characters does, or where the last match ended.
# Saying so keeps the search linear in texts with very long runs.
_PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_HINTS = {"email": "@", "phone": "+"}
_PART = r"(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)|0++)"
# Each known format has a digit or an @, and so has every word with the shape of one that overlaps it.
_INSTANCE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
ROUNDS = 3


def find_personal_data(docs: DataFrame, min_score: float = 0.8, min_known: int = 5) -> DataFrame:
    """Add ``personal``: spans of e-mail and IP addresses, card and phone numbers, and of
    identifiers (kind ``context``) known only by where they stand.

    ``docs`` has doc_id, text and any other columns; the whole text is read, null as empty. IP
    parts are at most 255, cards have 12 to 19 digits that pass the Luhn check, phone numbers 9
    to 15; other matches are dropped and not tried again.

    Words with a digit or an @ are instances; the two words before one, with its shape, are its pattern.
    Instances that overlap a known format are seeds. In rounds, a pattern's score is the mean
    score of its instances, and an unknown instance's that of its patterns. The unknown
    instances of patterns with at least ``min_score`` and ``min_known`` different seeds are
    added. An existing column called personal is replaced; repeated rows are judged alike.
    """
    names = [c for c in docs.columns if c != "personal"]
    docs = docs.select(*names)
    row = F.xxhash64("doc_id", "text")
    found = materialize(_discovered(docs, row, min_score, min_known))
    marked = with_possible(docs, row, blocked_filter(found, F.col("_row")), "_possible")
    met = (marked.where("_possible").withColumn("_row", row).join(found, "_row", "left").select(*names, "_found"))
    every = marked.where("NOT _possible").select(*names, no_spans().alias("_found")).union(met)
    return every.select(*names, in_order(_known(), F.coalesce("_found", no_spans())).alias("personal"))


def _known() -> Column:
    """Spans of the known formats in the column ``text``."""
    text, spans = F.coalesce("text", F.lit("")), []
    for rank, kind in enumerate(BASE_KINDS):
        own = only(find_spans(text, _PATTERNS[kind], kind, rank), partial(_valid, kind))
        hint = F.contains(text, F.lit(_HINTS[kind])) if kind in _HINTS else text.rlike("[0-9]")
        spans.append(F.when(hint, own).otherwise(no_spans()))
    return F.flatten(F.array(*spans))


def _valid(kind: str, match: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return match.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), F.call_function("luhn_check", digits)).otherwise(False)
    return F.length(digits).between(9, 15)


def _discovered(docs: DataFrame, row: Column, min_score: float, min_known: int) -> DataFrame:
    """Per row hash the instances of trusted patterns that no known format covers."""
    marked = docs.where(F.col("text").rlike("[0-9@]")).select(
        row.alias("_row"), "text", _known().alias("known"),
        find_spans(F.col("text"), _INSTANCE, "context", len(BASE_KINDS)).alias("instances"))
    mentions = marked.select("_row", "text", "known", F.explode("instances").alias("span"))
    before = F.substring("text", F.greatest(F.col("span.start") - 79, F.lit(1)), F.least("span.start", F.lit(80)))
    shape = F.regexp_replace(F.regexp_replace("span.found", r"\p{L}+", "a"), "[0-9]+", "9")
    mentions = materialize(mentions.select(
        "_row", "span", F.exists("known", lambda k: (k["start"] < F.col("span.end")) & (k["end"] > F.col("span.start")))
        .alias("seed"),
        F.xxhash64(F.lower(F.regexp_extract(before, r"(\S+\s+\S+)\s+$", 1)), shape).alias("pattern"),
        F.xxhash64("span.found").alias("instance")))
    edges = materialize(mentions.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
                        .withColumn("score", F.col("seed").cast("double")))
    for _ in range(ROUNDS):
        patterns = _mean(edges, "pattern")
        scored = spread_join(edges.drop("score"), patterns, ["pattern"], "links", ["instance"])
        instances = _mean(scored, "instance")
        edges = materialize(spread_join(scored.drop("score"), instances, ["instance"], "links", ["pattern"])
                            .withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.col("score"))))
    trusted = materialize(edges.groupBy("pattern").agg(
        F.avg("score").alias("score"), F.count_if("seed").alias("known"), F.count("*").alias("links"))
        .where((F.col("score") >= min_score) & (F.col("known") >= min_known)).select("pattern", "links"))
    return (spread_join(mentions.where("NOT seed"), trusted, ["pattern"], "links", ["_row"])
            .groupBy("_row").agg(F.collect_set("span").cast(f"array<{SPAN}>").alias("_found")))


def _mean(edges: DataFrame, by: str) -> DataFrame:
    return materialize(edges.groupBy(by).agg(F.avg("score").alias("score"), F.count("*").alias("links")))
