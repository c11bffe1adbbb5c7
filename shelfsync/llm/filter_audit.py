"""Filter interaction audit: what each filter removes, in every order that the filters can run in.

Each filter has a stored table of the documents that fail it. What a filter still removes depends
only on the set of filters before it, not on their order; anti and semi joins with the tables
count it for each set, and the orders are read off from the sets.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.llm.text import fingerprint
from shelfsync.session import materialize

_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit_filters(docs: DataFrame, labels: DataFrame, conditions: Mapping[str, Column], repeated: str) -> DataFrame:
    """Count what every filter removes at each step of every order of the filters.

    ``docs`` has doc_id, source and text, ``labels`` doc_id, quality and toxic. ``conditions``
    gives for each filter, named by one letter, when a document fails it, as an expression over
    ``text`` (never null). The further filter ``repeated`` fails texts that a smaller doc_id
    has too; a null doc_id is larger than all others. All orders are returned, so their number
    is the factorial of the filters'.

    Returns for each source (part; null is ''), filter_order and step: kept (documents left after
    the step), removed (by the step's filter), redundant (fail it, but were removed before),
    unique_fails (fail no other filter), good_lost and toxic_lost (removed, with a label quality 1
    or toxic 1) and shapley (removed by this filter, over all orders). Rows that repeat are
    counted as documents of their own. An empty table of documents has no parts.
    """
    letters = sorted([*conditions, repeated])
    marked = materialize(_marked(docs, labels, conditions))
    fails = _failing(marked, list(conditions), repeated)
    sets = ["".join(chosen) for size in range(len(letters) + 1) for chosen in itertools.combinations(letters, size)]

    everyone = marked.select("row", "part").withColumn("after", F.explode(F.array(*map(F.lit, sets))))
    failed = fails.withColumn("before", F.explode(F.filter(F.array(*map(F.lit, sets)),
                                                          lambda chosen: ~F.contains(chosen, F.col("failed")))))
    table = fails.select(F.col("row").alias("_row"), F.col("failed").alias("_failed"))

    def in_set(rows: DataFrame, chosen: str) -> Column:
        return (rows["row"] == table["_row"]) & F.contains(rows[chosen], table["_failed"])

    survivors = everyone.join(table, in_set(everyone, "after"), "left_anti").groupBy("part", "after").agg(
        F.count("*").alias("kept"))
    removals = failed.join(table, in_set(failed, "before"), "left_anti").groupBy("part", "failed", "before").agg(
        F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost"))
    redundant = failed.join(table, in_set(failed, "before"), "left_semi").groupBy("part", "failed", "before").agg(
        F.count("*").alias("redundant"))
    steps = _steps(marked.select("part").distinct(), letters)
    of_filter = Window.partitionBy("part", "failed")
    return (steps.join(survivors, ["part", "after"], "left").join(removals, ["part", "failed", "before"], "left")
            .join(redundant, ["part", "failed", "before"], "left").na.fill(0)
            .withColumn("unique_fails", F.max(F.when(F.col("step") == len(letters), F.col("removed"))).over(of_filter))
            .withColumn("shapley", F.sum("removed").over(of_filter))
            .select("part", "filter_order", "step", *_COUNTS))


def _marked(docs: DataFrame, labels: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """One short row a document: its number, part, labels, filters and a hash of its text."""
    docs = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    low, high = fingerprint("text")
    short = docs.select("doc_id", "part", low.alias("low"), high.alias("high"),
                        *(condition.alias(f"fails_{letter}") for letter, condition in conditions.items()))
    return (short.join(known, "doc_id", "left").na.fill(False, ["good", "toxic"])
            .withColumn("row", F.monotonically_increasing_id()))


def _failing(marked: DataFrame, letters: list[str], repeated: str) -> DataFrame:
    """The failing documents' tables, one for each filter, read as one with the filter's name."""
    first = marked.groupBy("low", "high").agg(F.min("doc_id").alias("first_id"))
    same = ((marked["low"] == first["low"]) & (marked["high"] == first["high"])
            & marked["doc_id"].eqNullSafe(first["first_id"]))
    tables = {letter: marked.where(f"fails_{letter}") for letter in letters}
    tables[repeated] = marked.join(first, same, "left_anti")
    found = None
    for letter, rows in tables.items():
        stored = materialize(rows.select("row", "part", "good", "toxic")).withColumn("failed", F.lit(letter))
        found = stored if found is None else found.union(stored)
    return found


def _steps(parts: DataFrame, letters: list[str]) -> DataFrame:
    """All steps of all orders for each part, with the sets of filters before and after the step."""
    orders = ["".join(order) for order in itertools.permutations(letters)]

    def chosen(until: Column) -> Column:
        return F.array_join(F.array_sort(F.slice(F.split("filter_order", ""), F.lit(1), until)), "")

    return (parts.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders))))
            .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
            .select("*", F.substring("filter_order", F.col("step"), F.lit(1)).alias("failed"),
                    chosen(F.col("step") - 1).alias("before"), chosen(F.col("step")).alias("after")))
