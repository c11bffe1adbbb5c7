"""Line dedup: lines that many documents repeat are dropped from all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.joins import spread_join
from shelfsync.llm.text import WHITE_SPACE, ascii_lower, fingerprint
from shelfsync.session import materialize


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Drop the lines found in at least ``min_docs`` documents; add n_lines and n_dropped.

    ``docs`` has ``text`` and any other columns. Lines are equal if they are so without white
    space at their ends and with A-Z lower-cased; keys of fewer than ``min_chars`` characters
    are never dropped. The lines left keep their order. n_lines counts the lines before.

    Every row is a document of its own, also if it repeats another row. A null or empty text is
    one empty line and comes back as an empty text. Columns called n_lines or n_dropped are
    replaced. An empty table gives an empty table.

    Only line hashes and positions are shuffled to find the lines to drop; the texts are
    shuffled once, to meet their positions.
    """
    columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    rows = docs.select(F.struct(*columns).alias("rest") if columns else F.lit(None).alias("rest"),
                       F.coalesce("text", F.lit("")).alias("text"))
    row, other = fingerprint("rest", "text")
    keys = rows.select(F.explode(F.array_distinct(F.transform(
        F.split(ascii_lower(F.col("text")), "\n", -1), _stripped))).alias("line"))
    frequent = materialize(_hashed(keys, min_chars).groupBy("h1", "h2").agg(F.count("*").alias("docs"))
                           .where(F.col("docs") >= min_docs))
    lines = rows.select(row.alias("row"), other.alias("other"),
                        F.posexplode(F.split(ascii_lower(F.col("text")), "\n", -1)).alias("at", "line"))
    lines = _hashed(lines.withColumn("line", _stripped(F.col("line"))), min_chars, "row", "other", "at")
    dropped = (spread_join(lines, frequent, ["h1", "h2"], "docs", ["row", "at"])
               .groupBy("row", "other").agg(F.collect_set("at").alias("dropped")))
    joined = (rows.select("rest", row.alias("row"), other.alias("other"), F.split("text", "\n", -1).alias("lines"))
              .join(dropped, ["row", "other"], "left"))
    positions = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(positions, "dropped"), lambda at: F.get("lines", at))
    return joined.select(
        *(F.col("rest")[c].alias(c) for c in columns),
        F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    ).select(*dict.fromkeys([*docs.columns, "n_lines", "n_dropped"]))


def _stripped(line: Column) -> Column:
    return F.trim(line, F.lit(WHITE_SPACE))


def _hashed(lines: DataFrame, min_chars: int, *columns: str) -> DataFrame:
    h1, h2 = fingerprint("line")
    return lines.where(F.char_length("line") >= min_chars).select(*columns, h1.alias("h1"), h2.alias("h2"))
