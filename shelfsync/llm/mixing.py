"""Mixing of sources to target weights: whole documents are repeated or left out by their source's rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.functions.ordering import ordinal_rank
from shelfsync.llm.joins import spread_join
from shelfsync.llm.text import WHITE_SPACE
from shelfsync.session import materialize

# Sources up to this number (about 100 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_SOURCES = 50_000
_ADDED = ["size", "source_size", "target", "copies"]
_WORD = "[^" + "".join(f"\\x{ord(c):02x}" for c in WHITE_SPACE) + "]+"


def plan_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Add to each document how often the mix takes it.

    ``docs`` has doc_id, source, text and any other columns. A document's size is its number of
    words, split at ASCII white space; null texts have none. Sources in code point order, null
    last, get the ``weights`` in turn, over and over. The mix is as large as all documents
    together, and shared out by weight; no source gets more than ``max_repeats`` times its own
    size, and what it leaves is shared by the others.

    Added are size, source_size, target (the source's share, in words) and copies. A document is
    taken floor(target / source_size) times, and once more if a number drawn from its id and the
    seed falls below the fraction, so reruns agree. Rows with equal ids draw the same number.
    Sources without words have target 0. Columns named like the added ones are replaced.
    """
    names = [name for name in docs.columns if name not in _ADDED]
    sized = docs.select(*names, F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"))
    # A join leaves out null keys, so a source is joined by a text that is never null.
    sized = sized.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    targets = materialize(_targets(sized, weights, max_repeats))
    if targets.count() <= BROADCAST_SOURCES:
        joined = sized.join(F.broadcast(targets.drop("_docs")), "_source")
    else:
        joined = spread_join(sized, targets, ["_source"], "_docs", ["doc_id"])
    rate = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    return joined.withColumn("copies", (F.floor(rate) + (_drawn("doc_id", seed) < rate - F.floor(rate)).cast("int")).cast("int")
                             ).select(*names, *_ADDED)


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """The mix itself: each document as often as ``plan_mix`` takes it, with its own columns."""
    return (plan_mix(docs, weights, max_repeats, seed)
            .withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
            .select(*(name for name in docs.columns if name not in _ADDED)))


def _drawn(key: str, seed: int) -> Column:
    """A number from 0 up to 1, by a hash of the key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / F.lit(float(1 << 53))


def _targets(sized: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """One row a source: its size, its number of documents and its target."""
    sizes = sized.groupBy("_source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    # '' stands for null, which comes last.
    order = [F.col("_source") == "", F.col("_source")]
    turn = (F.col("_rank") - 1) % len(weights)
    sources = materialize(ordinal_rank(sizes, [], order, "_rank").withColumn(
        "_weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int"))).drop("_rank"))
    most, share = F.col("source_size") * F.lit(float(max_repeats)), 0.0
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while True:  # each step fills at least one more source, or is the last
        full = F.col("_weight") * share > most
        taken, weight = sources.agg(F.sum(F.when(full, most).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("_weight")))).first()
        following = (total - taken) / weight if weight else share
        if following <= share:
            break
        share = following
    return sources.select("_source", "source_size", "_docs", F.least(most, F.col("_weight") * share).alias("target"))
