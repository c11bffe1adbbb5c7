"""Joins for keys of any size: hot keys are spread, hopeless rows never shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# No task of a spread join gets more than about this share of the weight of all keys.
SHARE = 1 / 1000
# Words of 64 bits in a Bloom filter: 131,072 rows however many keys it holds, so that it can
# always be broadcast. Beyond about a million keys it lets more rows pass, never fewer.
FILTER_WORDS = 1 << 17


def spread_join(rows: DataFrame, keyed: DataFrame, on: list[str], weight: str,
                spread_by: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``keyed``, which has in ``weight`` its key's count of rows.

    A key above SHARE of the whole weight is cut into parts by a hash of ``spread_by``, and its
    row in ``keyed`` is copied to each part. Fewer than 1 / SHARE keys can be that heavy, so the
    table of their parts is small enough to broadcast at any size of input. ``keyed`` is read
    three times: pass a stored table. ``weight`` is not part of the result.
    """
    total = keyed.agg(F.sum(weight)).first()[0]
    if not total:
        return rows.join(keyed.drop(weight), on, how)
    parts = F.ceil(F.col(weight) / F.lit(total * SHARE)).cast("int")
    heavy = keyed.select(*on, parts.alias("_parts")).where("_parts > 1").distinct()
    dealt = (rows.join(F.broadcast(heavy), on, "left")
             .withColumn("_part", F.when(F.col("_parts").isNull(), 0)
                         .otherwise(F.pmod(F.xxhash64(*spread_by), "_parts")).cast("int"))
             .drop("_parts"))
    copies = (keyed.withColumn("_part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
              .drop(weight))
    return dealt.join(copies, [*on, "_part"], how).drop("_part")


def _bits(key: Column) -> Column:
    """Four bits of a 64-bit word, chosen by the upper half of a key's hash."""
    chosen = [F.call_function("shiftleft", F.lit(1).cast("long"),
                              F.shiftright(key, shift).bitwiseAND(F.lit(63)).cast("int"))
              for shift in (32, 38, 44, 50)]
    return chosen[0].bitwiseOR(chosen[1]).bitwiseOR(chosen[2]).bitwiseOR(chosen[3])


def blocked_filter(keys: DataFrame, key: Column) -> DataFrame:
    """A blocked Bloom filter of the 64-bit hashes ``key``: each key sets bits in one word."""
    return (keys.select(F.pmod(key, F.lit(FILTER_WORDS)).cast("int").alias("_word"), _bits(key).alias("_bits"))
            .groupBy("_word").agg(F.bit_or("_bits").alias("_bits")))


def with_possible(rows: DataFrame, key: Column, keys_filter: DataFrame, name: str) -> DataFrame:
    """Add the boolean ``name``: false where the filter surely lacks the row's key."""
    marked = rows.withColumn("_key", key).withColumn("_word", F.pmod("_key", F.lit(FILTER_WORDS)).cast("int"))
    wanted = _bits(F.col("_key"))
    return (marked.join(F.broadcast(keys_filter), "_word", "left")
            .withColumn(name, F.coalesce(F.col("_bits").bitwiseAND(wanted) == wanted, F.lit(False)))
            .drop("_key", "_word", "_bits"))


def without_ids(rows: DataFrame, dropped: DataFrame, once: DataFrame, column: str) -> DataFrame:
    """``rows`` less those whose id is in ``dropped``; of ids in ``once``, equal texts stay once.

    Only rows that a Bloom filter of both id tables lets pass are shuffled; all others go
    straight through. Both tables hold one column, named as the rows' id ``column``.
    """
    listed = blocked_filter(dropped.unionByName(once), F.xxhash64(column))
    marked = with_possible(rows, F.xxhash64(column), listed, "_possible")
    checked = (marked.where("_possible").join(dropped, column, "left_anti")
               .dropDuplicates([column, "text"]))
    return marked.where("NOT _possible").unionByName(checked).select(*rows.columns)
