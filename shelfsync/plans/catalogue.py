"""Reports over the catalogue's own records: loading, selection, rewrites and change capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.config import DEFAULT
from shelfsync.functions.marc import first_value
from shelfsync.operators import authorities as A
from shelfsync.operators import changes as C
from shelfsync.operators import rewrite as R
from shelfsync.operators import selection as SEL
from shelfsync.plans import params as P
from shelfsync.sources import records as REC
from shelfsync.sources.marcxml import record_xml
from shelfsync.sources.tables import Tables


def load_source_records(spark: SparkSession, folder: str) -> DataFrame:
    """Both record types, schema-checked and validated, with ``n_fields``; malformed and
    duplicate rows are held back (see ``load_and_store`` for the quarantine table)."""
    t = Tables(spark, folder)
    records, _ = REC.load_source_records(spark, t.path("bib_records"), t.path("auth_records"))
    return records.select(*REC.RECORD_COLUMNS, F.col("n_fields").cast("int"))


def load_and_store(spark: SparkSession, folder: str, out: str) -> tuple[str, str]:
    """Load, validate and write the record table partitioned by record type, and the
    quarantined rows beside it. Returns the two paths."""
    t = Tables(spark, folder)
    records, quarantined = REC.load_source_records(spark, t.path("bib_records"), t.path("auth_records"))
    rec_path, q_path = f"{out.rstrip('/')}/records", f"{out.rstrip('/')}/quarantine"
    REC.write_records(records, rec_path)
    quarantined.write.mode("overwrite").parquet(q_path)
    return rec_path, q_path


def project_subfields(spark: SparkSession, folder: str) -> DataFrame:
    """Every bib subfield as a row with its field and subfield positions."""
    return SEL.project_subfields(Tables(spark, folder).bibs(), ["id"])


def select_modified(spark: SparkSession, folder: str) -> DataFrame:
    """Records of both types updated within the two-week window, bounds inclusive."""
    recs = Tables(spark, folder).records()
    return SEL.select_modified(recs, P.MODIFIED_SINCE, P.MODIFIED_TO).select("record_type", "id", "updated")


def select_since_log(spark: SparkSession, folder: str) -> DataFrame:
    """Bibs updated since the start of the export job's last finished run."""
    t = Tables(spark, folder)
    selected, _ = SEL.select_since_log(t.bibs(), t.export_log(), P.EXPORT_JOB, "bib")
    return selected.select("id", "updated", "bound")


def seed_log_marker(spark: SparkSession, folder: str, log_path: str, now) -> DataFrame:
    """First run of a job: append the run marker the next run's lower bound comes from."""
    t = Tables(spark, folder)
    _, seed = SEL.select_since_log(t.bibs(), t.export_log(), P.EXPORT_JOB, "bib", now)
    seed.write.mode("append").parquet(log_path)
    return seed


def links_a_corporate_body() -> Column:
    """Predicate: some 710 (added corporate name) takes its value from an authority."""
    return F.exists(F.col("datafields"), lambda f: (f["tag"] == "710") & F.exists(
        f["subfields"], lambda s: s["xref"].isNotNull()))


def select_where(spark: SparkSession, folder: str) -> DataFrame:
    """Records matching an ad-hoc predicate over tags, subfield values and audit columns:
    bibs linking a corporate body from a 710, with a title, last edited by a named editor
    (not a bulk edit) in the second half of 2025."""
    recs = Tables(spark, folder).records()
    pred = ((F.col("record_type") == "bib") & links_a_corporate_body()
            & (first_value("245", "a") != "")
            & F.col("user").isNotNull() & (F.col("user") != "") & ~F.col("user").startswith(DEFAULT.bulk_edit_prefix)
            & (F.col("updated") >= F.lit("2025-07-01 00:00:00").cast("timestamp")))
    return SEL.select_where(recs, pred).select("record_type", "id", "updated", "user")


def exclude_drafts(spark: SparkSession, folder: str) -> DataFrame:
    """Bibs that are not drafts, with their first title."""
    bibs = Tables(spark, folder).bibs()
    return SEL.exclude_drafts(bibs).select("id", first_value("245", "a").alias("title"))


def exclude_bulk_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Records not last edited by a bulk-edit user (null user read as 'system')."""
    return SEL.exclude_bulk_edits(Tables(spark, folder).records()).select("record_type", "id", "user_norm")


def strip_control_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Control fields of every record without 001 and 005."""
    return R.strip_control_fields(Tables(spark, folder).records()).select("record_type", "id", "controlfields")


def rekey_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """The rewritten 035 fields of every record, one row per subfield."""
    out = R.rekey_identifiers(Tables(spark, folder).records().select("record_type", "id", "datafields"))
    f35 = out.select("record_type", "id", F.posexplode(F.filter("datafields", lambda f: f["tag"] == "035"))
                     .alias("field_pos", "f"))
    return f35.select("record_type", "id", "field_pos", F.posexplode("f.subfields").alias("sub_pos", "s")).select(
        "record_type", "id", "field_pos", "sub_pos", F.col("s.code").alias("code"), F.col("s.value").alias("value"))


def classify_records(spark: SparkSession, folder: str) -> DataFrame:
    """The 980 values each record gets, in order."""
    recs = Tables(spark, folder).records()
    labels = R.classification(F.col("record_type"), F.col("datafields"))
    return recs.select("record_type", "id", F.posexplode(labels).alias("pos", "value"))


def clean_values(spark: SparkSession, folder: str) -> DataFrame:
    """Subfields that survive value cleaning, with positions after the removals."""
    recs = R.clean_values(Tables(spark, folder).records().select("record_type", "id", "datafields"))
    return SEL.project_subfields(recs, ["record_type", "id"])


def resolve_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Every linked bib subfield with the value its authority heading supplies."""
    t = Tables(spark, folder)
    return A.resolve_links(t.bibs(), t.auths()).select("id", "field_pos", "sub_pos", "tag", "code", "xref", "value")


def defer_unresolved(spark: SparkSession, folder: str) -> DataFrame:
    """Per bib: whether a link cannot be resolved, and how many."""
    t = Tables(spark, folder)
    counts = A.unresolved_counts(t.bibs(), t.auths())
    return (t.bibs().select("id").join(counts, "id", "left")
            .select("id", (F.coalesce("n_unresolved", F.lit(0)) > 0).alias("unresolved"),
                    F.coalesce("n_unresolved", F.lit(0)).cast("int").alias("n_unresolved")))


def transform_auths(spark: SparkSession, folder: str) -> DataFrame:
    """Export rewrite of authorities, and of the authority tombstones since the bound."""
    t = Tables(spark, folder)
    live = t.auths().select(*REC.RECORD_COLUMNS).withColumn("is_tombstone", F.lit(False))
    tomb = C.tombstone_records(C.tombstones_absent(t.history().filter(F.col("record_type") == "auth"),
                                                   t.records(), P.TOMBSTONE_SINCE)).withColumn("is_tombstone", F.lit(True))
    out = R.transform_auths(live.unionByName(tomb))
    return out.select("record_type", "id", "is_tombstone", "updated", "controlfields", "datafields",
                      F.size("datafields").alias("n_fields"))


def write_marcxml(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored record as one MARCXML ``<record>`` element; links hold their heading and ``$0``."""
    t = Tables(spark, folder)
    recs = A.fill_links(t.records(), t.auths())
    return recs.select("record_type", "id", record_xml(F.col("controlfields"), F.col("datafields")).alias("xml"))


def change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Every key the monthly sync window must consider, with why."""
    t = Tables(spark, folder)
    return C.change_set(t.records(), t.files(), t.history(), P.SYNC_SINCE, P.SYNC_TO)


def changed_file_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct symbols and URIs of files stored or updated in the window."""
    return C.changed_file_identifiers(Tables(spark, folder).files(), P.FILES_SINCE, P.FILES_TO)


def records_with_changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Bibs reached by a changed file through a symbol or a URI."""
    t = Tables(spark, folder)
    return C.records_with_changed_files(t.bibs(), t.files(), P.FILES_SINCE, P.FILES_TO)


def tombstones_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Export rule: deletions since the bound whose id is not live."""
    t = Tables(spark, folder)
    return C.tombstones_absent(t.history(), t.records(), P.TOMBSTONE_SINCE)


def tombstones_unrestored(spark: SparkSession, folder: str) -> DataFrame:
    """Sync rule: unrestored deletions in the window, not by the migration user."""
    return C.tombstones_unrestored(Tables(spark, folder).history(), P.TOMBSTONE_SINCE, P.TOMBSTONE_TO)
