"""Reports on the saved snapshot of the public copy: parsing, keys, presence and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.config import DEFAULT
from shelfsync.functions.marc import controlfield_value, fields, values
from shelfsync.functions.names import clean_filename, last_segment, link_host, percent_decode
from shelfsync.functions.times import wall_time_to_utc
from shelfsync.operators import authorities as A
from shelfsync.operators import files as FL
from shelfsync.operators import outbox as O
from shelfsync.operators import target as TG
from shelfsync.sources import marcxml as MX
from shelfsync.session import materialize
from shelfsync.sources.tables import Tables


def target_snapshot(t: Tables) -> DataFrame:
    """Parsed public-copy records of the snapshot (see ``marcxml.target_records``)."""
    return t.memo.get("target_snapshot") or MX.target_records(t.target_pages())


def store_snapshot(t: Tables) -> None:
    """Let a job that reads the snapshot several times parse it once."""
    if not {"target_copies", "target_snapshot"} & set(t.memo):
        t.memo["target_snapshot"] = materialize(target_snapshot(t))


def target_copies(t: Tables) -> DataFrame:
    """One public-copy record per catalogue key (``target.target_by_source``), parsed and
    picked once per job however many of its steps read it."""
    if "target_copies" not in t.memo:
        t.memo["target_copies"] = materialize(TG.target_by_source(target_snapshot(t)))
    return t.memo["target_copies"]


def read_copies(t: Tables, tag: str | None = None) -> DataFrame:
    """The records of ``target_copies`` for a job that reads them once: stored only if they are already.
    A job that compares the fields of one ``tag`` gets no others, so none go through the choice of a copy."""
    snapshot = target_snapshot(t) if tag is None else with_fields(target_snapshot(t), tag)
    return t.memo.get("target_copies") or TG.target_by_source(snapshot)


def narrow_target_copies(t: Tables, keys: DataFrame) -> None:
    """Let a job that only looks at ``keys`` (record_type, id) pick and store no other copies."""
    if "target_copies" not in t.memo:
        wanted = keys.select("record_type", F.col("id").alias("source_id")).distinct()
        t.memo["target_copies"] = materialize(TG.target_by_source(
            target_snapshot(t).join(wanted, ["record_type", "source_id"], "left_semi")))


def read_marcxml(spark: SparkSession, folder: str) -> DataFrame:
    """Saved MARCXML pages as nested records, links kept as text."""
    return MX.read_marcxml(Tables(spark, folder).target_pages())


def ingest_target_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per published record with its keys, UTC update time and deletion mark."""
    return MX.ingest_target_pages(Tables(spark, folder).target_pages()).withColumn(
        "n_fields", F.col("n_fields").cast("int"))


def store_target_records(spark: SparkSession, folder: str, out: str) -> str:
    """Parse the snapshot once and write the parsed records, partitioned by record type."""
    recs = target_snapshot(Tables(spark, folder))
    recs.write.mode("overwrite").partitionBy("record_type").parquet(out)
    return out


def key_target_records(spark: SparkSession, folder: str) -> DataFrame:
    """Published records that carry a catalogue id."""
    return TG.key_target_records(target_snapshot(Tables(spark, folder))).select("record_type", "target_id", "source_id")


def normalize_target_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every published field with a $0: the link without the authority prefix, and whether
    the link is foreign (the field must be resent)."""
    return TG.target_links(MX.read_marcxml(Tables(spark, folder).target_pages()))


def target_update_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each published record's 005 stamp and the UTC instant it stands for."""
    recs = MX.read_marcxml(Tables(spark, folder).target_pages())
    raw = controlfield_value("005")
    return recs.select("target_id", raw.alias("raw"), wall_time_to_utc(raw, DEFAULT.target_time_zone).alias("updated_utc"))


def presence(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Presence classification of live records and sync tombstones against the snapshot.

    With ``keys`` (record_type, id) only those keys are classified: the records, deletions
    and copies are narrowed to them before the presence join, so a run over a day's changes
    does not shuffle the whole catalogue.
    """
    records, history = t.records(), t.history()
    # Presence needs few of a copy's columns: unless the job stores copies anyway, only these are
    # read, and of the data fields only the 980s go through the choice of a copy.
    target_one = t.memo.get("target_copies") or TG.target_by_source(with_fields(target_snapshot(t), "980"))
    if keys is not None:
        # Read three times below; computed once.
        keys = materialize(keys.select("record_type", "id").distinct())
        records = records.join(keys, ["record_type", "id"], "left_semi")
        history = history.join(keys, ["record_type", "id"], "left_semi")
        target_one = target_one.join(keys, ["record_type", "id"], "left_semi")
    tomb = TG.sync_tombstones(history, records)
    return TG.classify_presence(records, tomb, target_one)


def classify_presence(spark: SparkSession, folder: str) -> DataFrame:
    """NEW, COMPARE or DELETE per catalogue key."""
    return presence(Tables(spark, folder)).select("record_type", "id", "action", "target_id")


def reconcile_missing_only(spark: SparkSession, folder: str) -> DataFrame:
    """Create and delete actions only, from presence alone."""
    p = presence(Tables(spark, folder))
    return TG.reconcile_missing_only(p).select("record_type", "id", "action", "target_id", "mode")


def duplicate_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Published copies beyond the first for one catalogue record: reconciliation acts on the
    lowest-numbered copy and reports these."""
    return TG.duplicate_copies(target_snapshot(Tables(spark, folder)))


def orphans(t: Tables) -> DataFrame:
    return TG.find_orphans(target_snapshot(t), t.records())


def orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Published records whose catalogue record no longer exists."""
    return orphans(Tables(spark, folder))


def orphans_in_files(spark: SparkSession, folder: str, saved: str) -> DataFrame:
    """The orphan report for a public copy saved as MARCXML files, in one folder a record type:
    ``<saved>/collection=bib`` and ``<saved>/collection=auth``."""
    recs = MX.read_marcxml_files(spark, saved).withColumnRenamed("collection", "record_type")
    keyed = recs.select("record_type", "target_id", MX.source_key(F.col("record_type"), F.col("datafields")).alias("source_id"),
                        MX.is_marked_deleted(F.col("datafields")).alias("is_deleted"))
    return TG.find_orphans(keyed, Tables(spark, folder).records())


def write_orphan_report(spark: SparkSession, folder: str, out: str) -> tuple[str, str]:
    """Write the orphan list as CSV and the coverage check beside it; returns both paths."""
    t = Tables(spark, folder)
    o = orphans(t)
    o.write.mode("overwrite").option("header", True).csv(f"{out.rstrip('/')}/orphans")
    cov = TG.snapshot_coverage(t.target_pages(), target_snapshot(t), o)
    cov.write.mode("overwrite").option("header", True).csv(f"{out.rstrip('/')}/coverage")
    return f"{out.rstrip('/')}/orphans", f"{out.rstrip('/')}/coverage"


def snapshot_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection: pages, declared total, records seen, orphans and completeness."""
    t = Tables(spark, folder)
    return TG.snapshot_coverage(t.target_pages(), target_snapshot(t), orphans(t))


def offered_files(copies: DataFrame, datafields: str) -> DataFrame:
    """Distinct names of the files that each published record offers on the public host,
    thumbnails left out, beside the other columns of ``copies``."""
    others = [c for c in copies.columns if c != datafields]
    f = copies.select(*others, F.explode(datafields).alias("f")).filter(F.col("f.tag") == "856")
    first3 = F.get(F.filter("f.subfields", lambda s: s["code"] == "3"), 0)["value"]
    u = f.select(*others, first3.alias("three"),
                 F.explode(F.transform(F.filter("f.subfields", lambda s: s["code"] == "u"), lambda s: s["value"])).alias("u"))
    u = u.filter((link_host(F.col("u")) == DEFAULT.target_host) & ~F.coalesce(F.col("three") == "Thumbnail", F.lit(False)))
    return u.select(*others, percent_decode(last_segment(F.col("u"))).alias("filename")).distinct()


def with_fields(copies: DataFrame, tag: str) -> DataFrame:
    """The published records with no other data fields than those of one tag."""
    return copies.withColumn("datafields", fields(tag))


def removal_patches(files: DataFrame) -> DataFrame:
    """A correction that removes each file (record_type, source_id, filename)."""
    prefix = F.when(F.col("record_type") == "bib", F.lit(DEFAULT.bib_prefix)).otherwise(F.lit(DEFAULT.auth_prefix))
    return files.select("record_type", "source_id", "filename",
                        F.concat(prefix, F.col("source_id").cast("string")).alias("ident"),
                        O.file_extension(F.col("filename")).alias("ext"),
                        F.lit("EXPUNGE").alias("command"), F.lit("correct").alias("mode"))


def file_removal_patches(spark: SparkSession, folder: str) -> DataFrame:
    """A correction removing each file the public copy holds for a catalogue record."""
    recs = TG.key_target_records(target_snapshot(Tables(spark, folder)))
    return removal_patches(offered_files(recs.select("record_type", "source_id", "datafields"), "datafields"))


def surplus_public_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files the public copy offers for a live bib although export would no longer attach them."""
    t = Tables(spark, folder)
    bibs = t.bibs()
    # Only the fields that offer files go through the choice of a copy and the join.
    copies = TG.target_by_source(with_fields(target_snapshot(t).filter("record_type = 'bib'"), "856"))
    offered = offered_files(copies.join(bibs.select("id"), "id", "left_semi").select("id", "target_id", "t_datafields"),
                            "t_datafields")
    links = bibs.select("id", F.explode(F.concat(values("561", "u"), values("856", "u"))).alias("u"))
    attached = (FL.attachment_manifest(FL.attachment_fields(bibs), t.files(), t.blacklist()).select("id", F.col("name").alias("filename"))
                .unionByName(links.select("id", clean_filename(last_segment(F.col("u"))).alias("filename"))))
    embargoed = FL.embargoed_ids(bibs, t.blacklist()).withColumn("embargoed", F.lit(True))
    return (offered.join(attached, ["id", "filename"], "left_anti").join(embargoed, "id", "left")
            .select("id", "target_id", "filename", F.coalesce("embargoed", F.lit(False)).alias("embargoed")))


def surplus_file_patches(spark: SparkSession, folder: str) -> DataFrame:
    """A correction removing each file of ``surplus_public_files``."""
    return removal_patches(surplus_public_files(spark, folder).select(
        F.lit("bib").alias("record_type"), F.col("id").alias("source_id"), "filename"))


def stale_headings(spark: SparkSession, folder: str) -> DataFrame:
    """Published records that show an old or removed authority heading, which no change of the
    record itself would bring up again."""
    t = Tables(spark, folder)
    return A.stale_headings(target_copies(t).filter("NOT t_deleted"), t.auths())
