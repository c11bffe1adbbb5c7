"""Reports on stored files and the attachments export adds to bibs, and whole-record exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.operators import authorities as A
from shelfsync.operators import changes as C
from shelfsync.operators import files as FL
from shelfsync.operators import groups as G
from shelfsync.operators import outbox as O
from shelfsync.operators import rewrite as R
from shelfsync.operators import selection as SEL
from shelfsync.plans import params as P
from shelfsync.sources import records as REC
from shelfsync.sources.marcxml import record_xml
from shelfsync.session import materialize
from shelfsync.sources.tables import Tables


def flag_embargoed(spark: SparkSession, folder: str) -> DataFrame:
    """Per bib: whether its symbol files are embargoed."""
    t = Tables(spark, folder)
    return FL.flag_embargoed(t.bibs().select("id", "datafields"), t.blacklist()).select("id", "embargoed")


def symbol_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Per bib and language: the newest file reached through the bib's first matching symbol."""
    t = Tables(spark, folder)
    return FL.symbol_attachments(t.bibs(), t.files(), t.blacklist()).select(
        "id", "lang", "file_id", "url", "label", "name")


def uri_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Per 561$u naming a stored file: the newest file with that URI and its attachment name."""
    t = Tables(spark, folder)
    return FL.uri_attachments(t.bibs(), t.files())


def latest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Newest stored file per URI and per (symbol, language)."""
    return FL.latest_files(Tables(spark, folder).files())


def select_with_files(spark: SparkSession, folder: str) -> DataFrame:
    """Bibs that receive at least one symbol attachment."""
    t = Tables(spark, folder)
    return FL.select_with_files(t.bibs(), t.files(), t.blacklist()).select("id")


def attachment_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every attachment export adds to each bib, in FFT order."""
    t = Tables(spark, folder)
    return FL.attachment_manifest(t.bibs(), t.files(), t.blacklist()).select(
        "id", "pos", "origin", "url", "label", "name", "tiff", "file_id", "source_pos")


def attachment_names(spark: SparkSession, folder: str) -> DataFrame:
    """The name that each attachment of a bib is stored under, unique within the bib."""
    t = Tables(spark, folder)
    return FL.attachment_manifest(t.bibs(), t.files(), t.blacklist()).select(
        "id", "pos", F.col("origin").alias("kind"), "url", "name")


def unpublished_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stored files that never reach a reader, since no export of a bib attaches them, and why."""
    t = Tables(spark, folder)
    return FL.unpublished_files(SEL.exclude_drafts(t.bibs()), t.files(), t.blacklist())


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of bibs that share document symbols and so publish the same files more than once."""
    return G.duplicate_documents(Tables(spark, folder).bibs())


def link_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """856 links on a file host, turned into attachments of the bib that holds them."""
    return FL.link_attachments(Tables(spark, folder).bibs()).select(
        "id", "field_pos", "place", "url", "name", "tiff", "lang")


def transformed_bibs(t: Tables, bibs: DataFrame | None = None) -> DataFrame:
    """Link-filled, rewritten and cleaned bibs ready for export (``n_unresolved`` kept)."""
    bibs = t.bibs().select(*REC.RECORD_COLUMNS) if bibs is None else bibs
    # The attachment lookups read a few link-filled fields many times. Only these are stored, so
    # the whole records are shuffled once and never written.
    deciding = materialize(A.fill_links(FL.attachment_fields(bibs), t.auths()))
    out = FL.transform_bibs(A.fill_links(bibs, t.auths()), t.files(), t.blacklist(), deciding=deciding)
    return R.clean_values(out)


def transform_bibs(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-record export rewrite of every bib."""
    t = Tables(spark, folder)
    out = transformed_bibs(t)
    return out.select("record_type", "id", "updated", "controlfields", "datafields",
                      F.size("datafields").alias("n_fields"),
                      F.size(F.filter("datafields", lambda f: f["tag"] == "FFT")).alias("n_attachments"),
                      "n_unresolved")


def batch_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """All bibs but drafts as exported, with links and attachments, packed into ``<collection>``
    payloads of at most ``BATCH_SIZE`` records."""
    t = Tables(spark, folder)
    rewritten = transformed_bibs(t, t.bibs().filter(~SEL.is_draft()))
    xml = rewritten.select("record_type", "id", record_xml(F.col("controlfields"), F.col("datafields")).alias("xml"))
    return O.batch_payloads(xml, P.BATCH_SIZE)


def export_selection(t: Tables, since=P.SYNC_SINCE, to=P.SYNC_TO) -> DataFrame:
    """Keys an export of the window from ``since`` to ``to`` sends: records modified in the window, bibs with
    changed files, and tombstones of deletions since the window start that are not live."""
    recs = t.records()
    live = C.change_set(recs, t.files(), t.history(), since, to).filter(~F.col("is_tombstone"))
    tomb = C.tombstones_absent(t.history(), recs, since)
    return live.select("record_type", "id", F.lit(False).alias("is_tombstone")).unionByName(
        tomb.select("record_type", "id", F.lit(True).alias("is_tombstone")))


def exported_records(t: Tables, since=P.SYNC_SINCE, to=P.SYNC_TO, more: DataFrame | None = None) -> DataFrame:
    """The export of the window from ``since`` to ``to`` as rewritten records: record_type, id, is_tombstone,
    n_unresolved, controlfields, datafields. Draft bibs are left out. Live records whose keys
    (record_type, id) are in ``more`` are exported too."""
    keys = export_selection(t, since, to).filter(~F.col("is_tombstone")).select("record_type", "id")
    keys = keys if more is None else keys.unionByName(more)
    recs = t.records().join(keys, ["record_type", "id"], "left_semi")
    recs = recs.filter((F.col("record_type") != "bib") | ~SEL.is_draft())
    tomb = C.tombstone_records(C.tombstones_absent(t.history(), t.records(), since))
    bibs = recs.filter(F.col("record_type") == "bib").unionByName(tomb.filter(F.col("record_type") == "bib"))
    auths = recs.filter(F.col("record_type") == "auth").unionByName(tomb.filter(F.col("record_type") == "auth"))
    out_b = transformed_bibs(t, bibs)
    out_a = R.clean_values(R.transform_auths(A.fill_links(auths, t.auths())))
    cols = ["record_type", "id", "n_unresolved", "controlfields", "datafields"]
    both = out_b.select(*cols).unionByName(out_a.select(*cols))
    return both.withColumn("is_tombstone", R.is_tombstone())


def export_to_marcxml(spark: SparkSession, folder: str, since=P.SYNC_SINCE, to=P.SYNC_TO) -> DataFrame:
    """The window's export as MARCXML ``<record>`` rows, in no fixed order; a file export keeps
    records with unresolved links."""
    t = Tables(spark, folder)
    out = exported_records(t, since, to)
    return out.select("record_type", "id", "is_tombstone",
                      record_xml(F.col("controlfields"), F.col("datafields")).alias("xml"))


def write_export_collection(spark: SparkSession, folder: str, path: str) -> None:
    """Write the monthly export as MARCXML collection files."""
    t = Tables(spark, folder)
    from shelfsync.sources.marcxml import write_marcxml
    write_marcxml(exported_records(t), path)


def export_submissions(spark: SparkSession, folder: str, since=P.SYNC_SINCE, to=P.SYNC_TO,
                       job: str = P.EXPORT_JOB, run_start=P.RUN_START) -> DataFrame:
    """The window's export, and the records that the job has queued, as submissions.

    Ready records become outbox rows; records whose links cannot be resolved are routed to the
    backlog queue instead. Columns: route, record_type, record_id, export_type, mode, export_start,
    export_id, token, source, time, export_end. Routes: 'outbox'; 'queue'; 'settled' for queued keys
    that were sent or no longer exist; 'log' for the rows of the export log, one a submission and,
    with export_end and no record_id, one end marker a record type.
    """
    t = Tables(spark, folder)
    key = ["record_type", "record_id"]
    queued = t.queue().select("source", *key).distinct()
    more = queued.filter(F.col("source") == job).select("record_type", F.col("record_id").alias("id"))
    out = materialize(exported_records(t, since, to, more).select(
        "record_type", "id", "n_unresolved", record_xml(F.col("controlfields"), F.col("datafields")).alias("xml")))
    # Export submissions carry no export type (sync submissions do); delivery checks let
    # typeless submissions through.
    ready = out.filter(F.col("n_unresolved") == 0)
    acts = ready.select("record_type", "id", F.lit(None).cast("string").alias("export_type"), F.lit("insertorreplace").alias("mode"), "xml")
    sent = O.submission_outbox(acts, run_start).drop("xml").withColumn("source", F.lit(job))
    start = F.to_timestamp(F.lit(str(run_start))).alias("export_start")
    deferred = out.filter(F.col("n_unresolved") > 0).select("record_type", F.col("id").alias("record_id"), start, F.lit(job).alias("source"))
    left = O.backlog_settle(queued, ready, t.records(), t.history())
    settled = queued.join(left, key, "left_anti").select("source", *key, start)
    rows = sent.withColumn("route", F.lit("outbox"))
    for route, found in (("queue", deferred), ("settled", settled), ("log", O.unanswered_log_rows(sent))):
        rows = rows.unionByName(found.withColumn("route", F.lit(route)), allowMissingColumns=True)
    return rows.select("route", *key, "export_type", "mode", "export_start", "export_id", "token", "source", "time", "export_end")


def queue_deferred(spark: SparkSession, folder: str, queue_folder: str, version: str) -> str:
    """Write the next backlog queue version with the export's deferred records (links that
    cannot be resolved yet) added for the export job; returns its path."""
    t = Tables(spark, folder)
    deferred = export_submissions(spark, folder).filter(F.col("route") == "queue").select(
        "record_type", F.col("record_id").alias("id"))
    added = O.backlog_add(t.queue(), O.queue_entries(deferred, P.EXPORT_JOB, P.RUN_START))
    return O.write_queue_version(added, queue_folder, version)
