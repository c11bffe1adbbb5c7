"""Positions in a global order without funnelling a group through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.session import materialize

_ROW_BITS = 33  # of a number by monotonically_increasing_id: the row's place in its partition


def ordinal_rank(df: DataFrame, group_cols: list[str], order_cols: list[str | Column], name: str = "rank",
                 num_partitions: int | None = None) -> DataFrame:
    """1-based position of each row within its group, in ``order_cols`` order.

    A window partitioned by the group would send a whole group (e.g. every pending bib)
    to one task. Instead rows are range-partitioned and sorted by (group, order), numbered, and
    stored with their numbers: all later steps read the same borders, whatever is computed again.
    A row's rank is its place in its own range plus the group's rows in earlier ranges, of which
    there is one count per range and group. ``order_cols`` must make the order total (end with a
    unique key), and ``group_cols`` must not be null.
    """
    keys = [*group_cols, *order_cols]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = materialize(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                         .withColumn("_at", F.monotonically_increasing_id())
                         .withColumn("_range", F.shiftright("_at", _ROW_BITS)))
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (stored.groupBy("_range", *group_cols).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
               .select("_range", *group_cols, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1)
                       .alias("_offset")))
    return (stored.join(offsets, ["_range", *group_cols])
            .withColumn(name, (F.col("_at") + F.col("_offset")).cast("bigint"))
            .drop("_range", "_at", "_offset"))
