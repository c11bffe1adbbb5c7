"""Selecting records: by id, id file, time window, export log, predicate; draft and bulk-edit filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.config import DEFAULT, SiteConfig
from shelfsync.functions.marc import first_value


def _ts(value) -> Column:
    return value if isinstance(value, Column) else F.to_timestamp(F.lit(str(value)))


def select_by_ids(records: DataFrame, ids: Iterable[int] | DataFrame) -> DataFrame:
    """Records whose id is listed. A frame of ids (column ``id``) is semi-joined, so any
    number of ids works; a Python list is an IN-list for small ad-hoc selections."""
    if isinstance(ids, DataFrame):
        return records.join(ids.select(F.col("id").cast("bigint").alias("id")).distinct(), "id", "left_semi")
    return records.filter(F.col("id").isin(sorted(set(int(i) for i in ids))))


def read_id_file(spark: SparkSession, path: str) -> DataFrame:
    """Ids from the first column of a headerless tab-separated file; non-integer lines are skipped."""
    lines = spark.read.text(path)
    first = F.split(F.col("value"), "\t", 2).getItem(0)
    return (lines.select(F.when(F.trim(first).rlike(r"^[+-]?[0-9]+$"), F.trim(first).try_cast("bigint")).alias("id"))
            .filter(F.col("id").isNotNull()))


def select_by_id_file(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Records whose id appears in the id file (no cap on the number of ids)."""
    return records.join(read_id_file(spark, path), "id", "left_semi")


def select_modified(records: DataFrame, since=None, to=None) -> DataFrame:
    """Records with ``since <= updated <= to`` (both inclusive; ``to`` optional).

    The bounds are plain comparisons on a top-level column, so they reach the Parquet scan.
    """
    if since is None:
        if to is not None:
            raise ValueError("an upper bound needs a lower bound")
        raise ValueError("a lower bound is required")
    cond = F.col("updated") >= _ts(since)
    if to is not None:
        cond = cond & (F.col("updated") <= _ts(to))
    return records.filter(cond)


def last_finished_run(log: DataFrame, source: str, record_type: str) -> DataFrame:
    """Start of the latest finished run (a row with ``export_end``) of a job for a record type."""
    return (log.filter((F.col("source") == source) & (F.col("record_type") == record_type)
                       & F.col("export_end").isNotNull())
            .agg(F.max("export_start").alias("bound")))


def select_since_log(records: DataFrame, log: DataFrame, source: str, record_type: str,
                     now=None) -> tuple[DataFrame, DataFrame]:
    """Records updated at or after the start of the job's last finished run.

    Returns (selection with a ``bound`` column, marker rows to append to the log). When the
    log has no finished run, nothing is selected and one run marker is returned to seed it.
    """
    bound = last_finished_run(log, source, record_type).scalar()
    selected = records.filter(F.col("updated") >= bound).withColumn("bound", bound)
    now_col = _ts(now) if now is not None else F.current_timestamp()
    seed = (last_finished_run(log, source, record_type).filter(F.col("bound").isNull())
            .select(F.lit(source).alias("source"), F.lit(record_type).alias("record_type"),
                    now_col.alias("export_start"), now_col.alias("export_end")))
    return selected, seed


def select_where(records: DataFrame, predicate: Column) -> DataFrame:
    """Records matching an ad-hoc predicate built from ``shelfsync.functions.marc`` accessors."""
    return records.filter(predicate)


def project_subfields(records: DataFrame, keys: Iterable[str] = ("id",)) -> DataFrame:
    """Long form: one row per subfield with field and subfield positions (0-based)."""
    keys = list(keys)
    f = records.select(*keys, F.posexplode("datafields").alias("field_pos", "f"))
    s = f.select(*keys, "field_pos", F.col("f.tag").alias("tag"), F.col("f.ind1").alias("ind1"),
                 F.col("f.ind2").alias("ind2"), F.posexplode("f.subfields").alias("sub_pos", "s"))
    return s.select(*keys, "field_pos", "tag", "ind1", "ind2", "sub_pos",
                    F.col("s.code").alias("code"), F.col("s.value").alias("value"), F.col("s.xref").alias("xref"))


def title(datafields: Column | None = None) -> Column:
    datafields = F.col("datafields") if datafields is None else datafields
    """First 245$a, '' if none."""
    return first_value("245", "a", datafields)


def is_draft(config: SiteConfig = DEFAULT, datafields: Column | None = None) -> Column:
    """Draft: the first 245$a, lower-cased, starts with the draft prefix (spaces not stripped)."""
    t = title(datafields if datafields is not None else F.col("datafields"))
    return F.lower(t).startswith(config.draft_title_prefix)


def exclude_drafts(records: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    return records.filter(~is_draft(config))


def normalized_user(user: Column | None = None) -> Column:
    user = F.col("user") if user is None else user
    """Editor with a null user read as 'system' ('' stays '')."""
    return F.coalesce(user, F.lit("system"))


def exclude_bulk_edits(records: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Drop records last edited by a bulk-edit user (case-sensitive prefix); adds ``user_norm``."""
    return (records.withColumn("user_norm", normalized_user())
            .filter(~F.col("user_norm").startswith(config.bulk_edit_prefix)))


def preview_selection(records: DataFrame, since, to) -> DataFrame:
    """Selected records with a mark: '*' if updated after ``to``, '**' if before ``since``."""
    mark = (F.when(F.col("updated") > _ts(to), "*") if to is not None else F.when(F.lit(False), "*"))
    mark = mark.when(F.col("updated") < _ts(since), "**").otherwise("")
    return records.select("id", "updated", mark.alias("mark"))
