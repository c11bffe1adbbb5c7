"""The public copy: keyed snapshot records, link normalisation, presence and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.config import DEFAULT, SiteConfig
from shelfsync.functions.marc import first_value
from shelfsync.operators.changes import tombstones_unrestored
from shelfsync.operators.selection import is_draft

KEY = ["record_type", "id"]


def key_target_records(target: DataFrame) -> DataFrame:
    """Published records that carry a catalogue id (``source_id``); others are left out."""
    return target.filter(F.col("source_id").isNotNull())


def target_by_source(target: DataFrame) -> DataFrame:
    """One public-copy record per catalogue key: the copy with the lowest target id.

    Returns record_type, id (the catalogue id), target_id, and the copy's datafields,
    controlfields and updated_utc. A row_number filter over the key lets Spark
    keep only the best copy per key on each partition before the shuffle.
    """
    keyed = key_target_records(target)
    w = Window.partitionBy("record_type", "source_id").orderBy(F.col("target_id").asc_nulls_last())
    ranked = keyed.withColumn("_rn", F.row_number().over(w))
    return ranked.filter(F.col("_rn") == 1).select(
        "record_type", F.col("source_id").alias("id"), "target_id",
        F.col("datafields").alias("t_datafields"), F.col("controlfields").alias("t_controlfields"),
        F.col("updated_utc").alias("t_updated"), F.col("is_deleted").alias("t_deleted"))


def duplicate_copies(target: DataFrame) -> DataFrame:
    """Published copies of a catalogue record beyond the one reconciliation acts on (the lowest
    target id): record_type, source_id, target_id, kept_target_id, n_copies.

    A row-number over the key marks the kept copy; the per-key count and minimum are
    partial aggregations, so a record with very many copies is never gathered in one task
    before the shuffle.
    """
    keyed = key_target_records(target).select("record_type", "source_id", "target_id")
    per_key = keyed.groupBy("record_type", "source_id").agg(
        F.count("*").alias("n_copies"), F.min("target_id").alias("kept_target_id"))
    w = Window.partitionBy("record_type", "source_id").orderBy(F.col("target_id").asc_nulls_last())
    ranked = keyed.join(per_key.filter(F.col("n_copies") > 1), ["record_type", "source_id"])
    return (ranked.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") > 1)
            .select("record_type", "source_id", "target_id", "kept_target_id", "n_copies"))


def normalize_target_links(datafields, config: SiteConfig = DEFAULT):
    """Strip the authority prefix from each field's first $0 (in place, every $0 of the
    field set to the stripped value of the first). A non-empty $0 without the prefix is
    foreign: every $0 of the field is dropped and the field is flagged ``resend``.

    Returns array<struct<field: datafield, link: string, resend: boolean, has0: boolean>>.
    """
    n = len(config.auth_prefix)

    def one(f):
        zeros = F.filter(f["subfields"], lambda s: s["code"] == "0")
        v = F.get(zeros, 0)["value"]
        has0 = F.size(zeros) > 0
        ok = v.startswith(config.auth_prefix)
        empty = F.coalesce(v == "", F.lit(False))
        foreign = has0 & ~ok & ~empty
        link = F.when(ok, F.substring(v, n + 1, 1 << 30)).when(empty, F.lit(""))
        first_zero = F.array_position(F.transform(f["subfields"], lambda s: s["code"]), F.lit("0"))
        stripped = F.transform(f["subfields"], lambda s, i: F.when(i == first_zero - 1, s.withField("value", link)).otherwise(s))
        fixed = (F.when(foreign, f.withField("subfields", F.filter(f["subfields"], lambda s: s["code"] != "0")))
                 .when(has0 & ok, f.withField("subfields", stripped)).otherwise(f))
        # Most fields have no $0 and stay as they are.
        linked = F.exists(f["subfields"], lambda s: s["code"] == "0")
        return F.when(linked, F.struct(fixed.alias("field"), link.alias("link"), foreign.alias("resend"), has0.alias("has0"))
                      ).otherwise(F.struct(f.alias("field"), F.lit(None).cast("string").alias("link"),
                                           F.lit(False).alias("resend"), F.lit(False).alias("has0")))

    return F.transform(datafields, one)


def target_links(target: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """One row per public-copy field with a $0: target_id, field_pos, tag, link, resend."""
    x = target.select("target_id", F.posexplode(normalize_target_links(F.col("datafields"), config)).alias("field_pos", "n"))
    return x.filter(F.col("n.has0")).select("target_id", "field_pos", F.col("n.field.tag").alias("tag"),
                                            F.col("n.link").alias("link"), F.col("n.resend").alias("resend"))


def sync_tombstones(history: DataFrame, records: DataFrame, since=None, to=None,
                    config: SiteConfig = DEFAULT) -> DataFrame:
    """Unrestored deletions (not by the migration user) whose id is not live."""
    t = tombstones_unrestored(history, since, to, config)
    return t.join(records.select(*KEY), KEY, "left_anti")


def classify_presence(records: DataFrame, tombstones: DataFrame, target_one: DataFrame,
                      config: SiteConfig = DEFAULT) -> DataFrame:
    """Decide per key: NEW (live, not a draft, no copy), COMPARE (live with a copy) or DELETE
    (tombstone whose copy is not marked DELETED in its first 980$a). Other cases give no row.

    Columns: record_type, id, action, target_id, is_tombstone, updated.
    """
    live = records.select(*KEY, "updated", is_draft(config).alias("draft"), F.lit(False).alias("is_tombstone"))
    dead = tombstones.select(*KEY, F.col("deleted_time").alias("updated"), F.lit(False).alias("draft"),
                             F.lit(True).alias("is_tombstone"))
    t = target_one.select(*KEY, "target_id", first_value("980", "a", F.col("t_datafields")).alias("t980"))
    t = t.withColumn("present", F.lit(True))
    j = live.unionByName(dead).join(t, KEY, "left")
    present = F.coalesce(F.col("present"), F.lit(False))
    action = (F.when(~F.col("is_tombstone") & ~present & ~F.col("draft"), "NEW")
              .when(~F.col("is_tombstone") & present, "COMPARE")
              .when(F.col("is_tombstone") & present & (F.col("t980") != "DELETED"), "DELETE"))
    return j.withColumn("action", action).filter(F.col("action").isNotNull()).select(
        *KEY, "action", "target_id", "is_tombstone", "updated")


def reconcile_missing_only(presence: DataFrame) -> DataFrame:
    """Create and delete actions only, with no field comparison (whole-record submissions)."""
    return presence.filter(F.col("action").isin("NEW", "DELETE")).withColumn("mode", F.lit("insertorreplace"))


def find_orphans(target: DataFrame, records: DataFrame) -> DataFrame:
    """Public-copy records with a catalogue id, not marked DELETED, whose id is not in the
    catalogue (compared per record type). Every duplicate copy gives a row."""
    t = target.filter(F.col("source_id").isNotNull() & ~F.col("is_deleted")).select(
        "record_type", "target_id", "source_id", F.col("source_id").alias("id"))
    return t.join(records.select(*KEY), KEY, "left_anti").select("record_type", "target_id", "source_id")


def page_coverage(pages: DataFrame) -> DataFrame:
    """Per record type: saved pages, declared total (greatest on any page), records seen, and
    whether that is all. Figures come from the pages themselves, so a page without records, or
    one that does not parse, still counts."""
    from shelfsync.sources.marcxml import page_summary
    return page_summary(pages).groupBy("record_type").agg(
        F.count("*").alias("pages"), F.max("total").alias("declared"), F.sum("n_records").alias("seen")).withColumn(
        "complete", F.coalesce(F.col("seen") >= F.col("declared"), F.lit(False)))


def search_coverage(pages: DataFrame) -> DataFrame:
    """Per record type: records seen and declared by its searches, and whether the type is complete.

    A search is complete if its pages hold the greatest total that any of them declares, a type
    if all its searches are and every page parses. A type without pages has no row.
    """
    from shelfsync.sources.marcxml import page_searches
    searches = page_searches(pages).groupBy("record_type", "search_id").agg(
        F.sum("n_records").alias("seen"), F.max("total").alias("declared"), F.bool_and("parses").alias("parses"))
    complete = F.col("parses") & F.coalesce(F.col("seen") >= F.col("declared"), F.lit(False))
    return searches.groupBy("record_type").agg(
        F.sum("seen").alias("seen"), F.sum("declared").alias("declared"), F.bool_and(complete).alias("complete"))


def gate_creates(creates: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``outcome`` to creates: 'hold' while the snapshot of their record type is incomplete,
    since the record may be published already, else 'create'."""
    whole = search_coverage(pages).filter("complete").select("record_type", F.lit("create").alias("outcome"))
    return creates.join(F.broadcast(whole), "record_type", "left").withColumn(
        "outcome", F.coalesce("outcome", F.lit("hold")))


def snapshot_coverage(pages: DataFrame, target: DataFrame, orphans: DataFrame) -> DataFrame:
    """Per collection: the figures of ``page_coverage`` and the number of orphans."""
    orph = orphans.groupBy("record_type").agg(F.count("*").alias("orphans"))
    return (page_coverage(pages).join(orph, "record_type", "left")
            .select(F.col("record_type").alias("collection"), F.col("pages").cast("bigint").alias("pages"),
                    F.col("declared").cast("bigint").alias("declared"), F.col("seen").cast("bigint").alias("seen"),
                    F.coalesce(F.col("orphans"), F.lit(0)).cast("bigint").alias("orphans"), "complete"))
