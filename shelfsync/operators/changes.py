"""Change capture: what a sync or export window must consider.

Modified records, bibs whose attached files changed, and tombstones of deleted records.
The file-change side is a distinct set of identifiers semi-joined against exploded bib
values, so there is no cap on how many symbols or URIs changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.config import DEFAULT, SiteConfig
from shelfsync.session import salted_lookup
from shelfsync.functions.marc import datafield, subfield


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.to_timestamp(F.lit(str(value)))


def in_window(col: Column, since=None, to=None) -> Column:
    """``since <= col <= to`` (either bound optional). Plain comparisons, so a filter on a
    top-level or struct column reaches the Parquet scan; a null time is never in a window."""
    cond = col.isNotNull() if since is None else col >= _ts(since)
    if to is not None:
        cond = cond & (col <= _ts(to))
    return cond


def changed_file_identifiers(files: DataFrame, since, to=None, config: SiteConfig = DEFAULT) -> DataFrame:
    """Distinct (kind, value): symbols ('symbol') and URIs ('uri') of files stored or updated
    in the window. Placeholder symbols are left out; values compare exactly."""
    changed = files.filter(in_window(F.col("timestamp"), since, to) | in_window(F.col("updated"), since, to))
    syms = (changed.select(F.explode("identifiers").alias("i"))
            .filter((F.col("i.type") == "symbol") & ~F.col("i.value").isin(list(config.placeholder_symbols)))
            .select(F.lit("symbol").alias("kind"), F.col("i.value").alias("value")))
    uris = changed.select(F.lit("uri").alias("kind"), F.col("uri").alias("value"))
    return syms.unionByName(uris).filter(F.col("value").isNotNull()).distinct()


def _tag_values(bibs: DataFrame, tag: str) -> DataFrame:
    f = bibs.select("id", F.explode(F.filter("datafields", lambda x: x["tag"] == tag)).alias("f"))
    return f.select("id", F.explode("f.subfields.value").alias("value")).filter(F.col("value").isNotNull())


def records_with_changed_files(bibs: DataFrame, files: DataFrame, since, to=None,
                               config: SiteConfig = DEFAULT) -> DataFrame:
    """Bibs where any 191 subfield value is a changed symbol (``by_symbol``) or any 561
    subfield value is a changed file URI (``by_uri``); the two tests are independent."""
    ids = changed_file_identifiers(files, since, to, config)
    by_sym = salted_lookup(_tag_values(bibs, "191"), ids.filter(F.col("kind") == "symbol").select("value"),
                           ["value"], ["id"], "left_semi").select("id").distinct()
    by_uri = salted_lookup(_tag_values(bibs, "561"), ids.filter(F.col("kind") == "uri").select("value"),
                           ["value"], ["id"], "left_semi").select("id").distinct()
    return (by_sym.withColumn("by_symbol", F.lit(True))
            .join(by_uri.withColumn("by_uri", F.lit(True)), "id", "full")
            .select("id", F.coalesce("by_symbol", F.lit(False)).alias("by_symbol"),
                    F.coalesce("by_uri", F.lit(False)).alias("by_uri")))


def tombstones_absent(history: DataFrame, records: DataFrame, since) -> DataFrame:
    """Export rule: deletions at or after ``since`` whose id is not live now (restores ignored)."""
    h = history.filter(in_window(F.col("deleted.time"), since)).select(
        "record_type", "id", F.col("deleted.time").alias("deleted_time"), F.col("deleted.user").alias("deleted_user"))
    return h.join(records.select("record_type", "id"), ["record_type", "id"], "left_anti").dropDuplicates(["record_type", "id"])


def is_unrestored(config: SiteConfig = DEFAULT) -> Column:
    """Deleted, not by the migration user (a null user qualifies), and not restored since (no
    restore, or a restore before the deletion)."""
    d = F.col("deleted")
    return (d["time"].isNotNull() & ~F.coalesce(d["user"] == config.migration_user, F.lit(False))
            & (F.col("restored.time").isNull() | (F.col("restored.time") < d["time"])))


def tombstones_unrestored(history: DataFrame, since, to=None, config: SiteConfig = DEFAULT) -> DataFrame:
    """Sync rule: deletions in the window that still hold (see ``is_unrestored``)."""
    d = F.col("deleted")
    return (history.filter(in_window(d["time"], since, to) & is_unrestored(config))
            .select("record_type", "id", d["time"].alias("deleted_time"), d["user"].alias("deleted_user"),
                    F.lit("DELETED").alias("marker"))
            .dropDuplicates(["record_type", "id"]))


def tombstone_records(tombstones: DataFrame) -> DataFrame:
    """Synthetic records for tombstones: only the id, the deletion time and user, and 980$a DELETED."""
    return tombstones.select(
        "record_type", "id", F.col("deleted_time").alias("updated"), F.col("deleted_user").alias("user"),
        F.array().cast("array<struct<tag:string,value:string>>").alias("controlfields"),
        F.array(datafield("980", F.array(subfield("a", "DELETED")))).alias("datafields"))


def change_set(records: DataFrame, files: DataFrame, history: DataFrame, since, to=None,
               delete_only: bool = False, config: SiteConfig = DEFAULT) -> DataFrame:
    """Keys a sync window must consider: record_type, id, reason, is_tombstone.

    Members are modified records ('modified'), bibs with changed files ('files') and
    tombstones ('deleted'). One row per key: a live record wins over a tombstone, and
    'modified' wins over 'files'. ``delete_only`` keeps only tombstones.
    """
    tomb = tombstones_unrestored(history, since, to, config).select(
        "record_type", "id", F.lit("deleted").alias("reason"), F.lit(True).alias("is_tombstone"), F.lit(2).alias("prio"))
    if delete_only:
        return tomb.drop("prio")
    keys = records.select("record_type", "id", "updated", "datafields")
    modified = keys.filter(in_window(F.col("updated"), since, to)).select(
        "record_type", "id", F.lit("modified").alias("reason"), F.lit(False).alias("is_tombstone"), F.lit(0).alias("prio"))
    bibs = keys.filter(F.col("record_type") == "bib")
    by_files = records_with_changed_files(bibs, files, since, to, config).select(
        F.lit("bib").alias("record_type"), "id", F.lit("files").alias("reason"),
        F.lit(False).alias("is_tombstone"), F.lit(1).alias("prio"))
    allrows = modified.unionByName(by_files).unionByName(tomb)
    best = allrows.groupBy("record_type", "id").agg(F.min_by(F.struct("reason", "is_tombstone"), F.col("prio")).alias("b"))
    return best.select("record_type", "id", F.col("b.reason").alias("reason"), F.col("b.is_tombstone").alias("is_tombstone"))
