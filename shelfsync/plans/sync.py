"""Reconciliation with the public copy: field diffs, file checks, actions, and the sync run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.config import DEFAULT
from shelfsync.functions.marc import controlfield_value, datafield, subfield
from shelfsync.operators import authorities as A
from shelfsync.operators import changes as C
from shelfsync.operators import diff as D
from shelfsync.operators import outbox as O
from shelfsync.operators import rewrite as R
from shelfsync.operators import selection as SEL
from shelfsync.operators import target as TG
from shelfsync.plans import params as P
from shelfsync.plans.attachments import transformed_bibs
from shelfsync.plans.monitoring import delivery_gate
from shelfsync.plans.public_copy import narrow_target_copies, presence, read_copies, store_snapshot, with_fields
from shelfsync.sources import records as REC
from shelfsync.sources.marcxml import record_xml
from shelfsync.session import materialize
from shelfsync.sources.tables import Tables

KEY = ["record_type", "id"]
RUN_COLUMNS = ("outcome string, record_type string, record_id bigint, action string, export_type string, mode string, "
               "export_start timestamp, export_id string, token string, source string, time timestamp, export_end timestamp")


def pairs_of(t: Tables, records: DataFrame | None = None, tag: str | None = None) -> DataFrame:
    """Live records (all, or the given ones) that have a published copy, paired with it.

    With ``tag``, both sides hold that tag's fields only, and records without one are left out.
    """
    records = t.records() if records is None else records
    if tag is not None:
        records = with_fields(records, tag).filter(F.size("datafields") > 0)
    filled = A.fill_links(records.select(*REC.RECORD_COLUMNS), t.auths())
    return D.build_pairs(filled, read_copies(t, tag))


def compared(t: Tables, records: DataFrame | None = None) -> DataFrame:
    """Every live record that has a published copy, compared with it (``diff.compare_pairs``)."""
    return D.compare_pairs(pairs_of(t, records), t.files(), t.blacklist())


def diffs_of(t: Tables, records: DataFrame | None = None, tag: str | None = None) -> DataFrame:
    """The per-pair field comparisons (``diff.field_diffs``) of live records with a copy, of all
    fields or of one tag's."""
    return D.field_diffs(pairs_of(t, records, tag))


def diff_source_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Tags whose catalogue fields are missing from the copy (Unicode NFD equality)."""
    return D.diff_source_fields(diffs_of(Tables(spark, folder)))


def diff_target_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Copy-only fields: their tag is taken when the catalogue has a field of the same tag and
    indicators ('take'), else the field is blanked for deletion ('blank')."""
    out = D.diff_target_fields(diffs_of(Tables(spark, folder)))
    return out.select(*KEY, "pos", "tag", "ind1", "ind2", "kind", F.size("field.subfields").alias("n_subfields"))


def diff_duplicate_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Bib tags repeated in the copy a different number of times than in the catalogue."""
    t = Tables(spark, folder)
    return D.diff_duplicate_fields(diffs_of(t, t.bibs())).select("id", "tag")


def diff_external_links(spark: SparkSession, folder: str) -> DataFrame:
    """Bibs whose external 856 links are not all present in the copy."""
    t = Tables(spark, folder)
    return D.diff_external_links(diffs_of(t, t.bibs(), "856")).select("id", F.lit("856").alias("tag"))


def missing_linked_files(spark: SparkSession, folder: str) -> DataFrame:
    """Bibs to replace whole because a file-host link has no matching file in the copy."""
    t = Tables(spark, folder)
    return diffs_of(t, t.bibs()).filter("linked_missing").select("id", "target_id")


def missing_uri_files(spark: SparkSession, folder: str) -> DataFrame:
    """Bibs to replace because a file reached by 561 URI is not among the copy's file names."""
    t = Tables(spark, folder)
    d = diffs_of(t, t.bibs())
    missing = D.missing_uri_files(D.uri_file_hits(d, t.files()))
    return d.join(missing, KEY, "left_semi").select("id", "target_id")


def symbol_file_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Bib symbols and languages whose stored file's size differs in the copy, or whose file
    the copy lacks: id, target_id, symbol, lang, file_id."""
    t = Tables(spark, folder)
    p = pairs_of(t, t.bibs())
    hits = D.symbol_file_hits(p, t.files(), t.blacklist()).filter("drift")
    return hits.join(p.select(*KEY, "target_id"), KEY).select("id", "target_id", "symbol", "lang", "file_id")


def file_count_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Bibs whose number of files held by the copy differs from the files the catalogue implies
    (a report; it triggers no action)."""
    t = Tables(spark, folder)
    d = diffs_of(t, t.bibs())
    counts = D.file_count_drift(d, D.uri_file_hits(d, t.files()), D.symbol_file_hits(d, t.files(), t.blacklist()))
    return counts.filter(F.col("copy_files") != F.col("source_files")).select("id", "target_id", "copy_files",
                                                                             "source_files")


def patch_fields(c: DataFrame) -> DataFrame:
    """Correction payload fields of each compared record that differs: the copy's 001, the
    catalogue fields of every taken tag, the blanked fields and the first 998."""
    d = D.decide(c).filter(F.col("decision") == "patch")
    return d.select(*KEY, "target_id", "take_tags", D.build_patch().alias("patch"),
                    F.array(F.struct(F.lit("001").alias("tag"),
                                     controlfield_value("001", F.col("t_controlfields")).alias("value"))).alias("patch_controls"))


def build_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Field-level correction payloads of records that differ from their copy."""
    p = patch_fields(compared(Tables(spark, folder)))
    return p.select(*KEY, "target_id", "take_tags", F.size("patch").alias("n_fields"),
                    record_xml(F.col("patch_controls"), F.col("patch"), write_id=True).alias("xml"))


def actions(t: Tables, records: DataFrame | None = None, tombstones: bool = True, first_id: int | None = None) -> DataFrame:
    """At most one action per catalogue key: of all, of those in ``records``, or of the ids from ``first_id`` up.

    NEW (create) and DELETE come from presence; a compared record whose file checks fail is
    replaced whole (UPDATE, insertorreplace); one whose fields differ is patched (UPDATE,
    correct). Columns: record_type, id, target_id, action, export_type, mode, is_tombstone,
    updated, take_tags.
    """
    store_snapshot(t)  # read by presence and by the comparison
    pres = presence(t, None if records is None else records.select(*KEY))
    if not tombstones:
        pres = pres.filter(~F.col("is_tombstone"))
    # Pairing leaves out the records without a copy, so presence need not be known first.
    recs = None if records is None else t.records().join(records.select(*KEY), KEY, "left_semi")
    if first_id is not None:
        # A range of ids is read as it is; no record is shuffled to find out whether it is wanted.
        pres = pres.filter(F.col("id") >= first_id)
        recs = (t.records() if recs is None else recs).filter(F.col("id") >= first_id)
    dec = D.decide(compared(t, recs)).filter(F.col("decision").isNotNull())
    patch = F.when(F.col("decision") == "patch", D.build_patch())
    controls = F.when(F.col("decision") == "patch", F.array(F.struct(
        F.lit("001").alias("tag"), controlfield_value("001", F.col("t_controlfields")).alias("value"))))
    dec = dec.select(*KEY, "decision", "take_tags", patch.alias("patch"), controls.alias("patch_controls"))
    base = pres.join(dec, KEY, "left")
    action = (F.when(F.col("action") == "NEW", "create").when(F.col("action") == "DELETE", "delete")
              .otherwise(F.col("decision")))
    out = base.withColumn("action", action).filter(F.col("action").isNotNull())
    return out.select(
        *KEY, "target_id", "action",
        F.when(F.col("action") == "create", "NEW").when(F.col("action") == "delete", "DELETE")
        .otherwise("UPDATE").alias("export_type"),
        F.when(F.col("action") == "patch", "correct").otherwise("insertorreplace").alias("mode"),
        "is_tombstone", "updated",
        F.coalesce("take_tags", F.array().cast("array<string>")).alias("take_tags"), "patch", "patch_controls")


def reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """One action per catalogue record or tombstone that is out of step with the copy."""
    return actions(Tables(spark, folder)).drop("patch", "patch_controls")


def backfill_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the whole id space (no tombstones) and count, per half-open id range, the
    records checked and the updates the range would send."""
    t = Tables(spark, folder)
    step = P.BACKFILL_STEP or 1000
    start = P.BACKFILL_START
    recs = t.records().filter(F.col("id") >= start)
    acts = actions(t, tombstones=False, first_id=start)
    rng = F.floor((F.col("id") - F.lit(start)) / F.lit(step)).cast("bigint")
    checked = recs.groupBy("record_type", rng.alias("r")).agg(F.count("*").alias("checked"))
    sent = acts.groupBy("record_type", rng.alias("r")).agg(F.count("*").alias("updates"))
    j = checked.join(sent, ["record_type", "r"], "left")
    return j.select("record_type", (F.col("r") * step + start).alias("range_start"),
                    ((F.col("r") + 1) * step + start).alias("range_end"), "checked",
                    F.coalesce("updates", F.lit(0)).alias("updates"))


def payload_xml(t: Tables, acts: DataFrame) -> DataFrame:
    """Submission XML of each action: the exported record for creates and replacements, the
    tombstone for deletions, the correction fields for patches."""
    key_acts = acts.select(*KEY, "action", "target_id")
    live = t.records().join(key_acts.filter(F.col("action").isin("create", "replace")), KEY, "left_semi")
    bibs = transformed_bibs(t, live.filter(F.col("record_type") == "bib").select(*REC.RECORD_COLUMNS))
    auths = R.clean_values(R.transform_auths(A.fill_links(
        live.filter(F.col("record_type") == "auth").select(*REC.RECORD_COLUMNS), t.auths())))
    whole = bibs.select(*KEY, "controlfields", "datafields").unionByName(auths.select(*KEY, "controlfields", "datafields"))
    whole = whole.select(*KEY, record_xml(F.col("controlfields"), F.col("datafields")).alias("xml"))
    prefix = F.when(F.col("record_type") == "bib", F.lit(DEFAULT.bib_prefix)).otherwise(F.lit(DEFAULT.auth_prefix))
    dels = key_acts.filter(F.col("action") == "delete").select(
        *KEY, record_xml(F.array(F.struct(F.lit("001").alias("tag"), F.col("target_id").cast("string").alias("value"))),
                         F.array(datafield("035", F.array(subfield("a", F.concat(prefix, F.col("id").cast("string"))))),
                                 datafield("980", F.array(subfield("a", "DELETED")))), write_id=True).alias("xml"))
    out = whole.unionByName(dels)
    if "patch" in acts.columns:
        out = out.unionByName(acts.filter(F.col("action") == "patch").select(
            *KEY, record_xml(F.col("patch_controls"), F.col("patch"), write_id=True).alias("xml")))
    return out


def without_bulk_edits(t: Tables, keys: DataFrame) -> DataFrame:
    """``keys`` less the records that a bulk-edit user last changed or deleted."""
    live = t.records().select(*KEY, "user")
    kept = SEL.exclude_bulk_edits(live.join(keys, KEY, "left_semi")).select(*KEY)
    deleted = t.history().select(*KEY, F.col("deleted.user").alias("user")).join(keys, KEY, "left_semi")
    dead = SEL.exclude_bulk_edits(deleted).select(*KEY).distinct().join(live, KEY, "left_anti")
    return kept.unionByName(dead)


def queued_keys(queue: DataFrame, job: str) -> DataFrame:
    """The record keys a job has in the queue."""
    return queue.filter(F.col("source") == job).select("record_type", F.col("record_id").alias("id")).distinct()


def sync_selection(t: Tables, since=P.SYNC_SINCE, to=P.SYNC_TO, job: str = P.SYNC_JOB) -> DataFrame:
    """Keys of one sync run: the window's change set plus the job's queue (tombstones rebuilt
    from the deletion history), bulk edits left out."""
    cs = C.change_set(t.records(), t.files(), t.history(), since, to).select(*KEY)
    return without_bulk_edits(t, cs.unionByName(queued_keys(t.queue(), job)).distinct())


def plan_run(t: Tables, keys: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """What one sync run sends for ``keys`` and what it leaves for the next run.

    The first frame holds the actions that go out, at most ``limit`` (0: all), live records
    first, oldest first. The second holds the keys to queue with their action:

    - those over the limit;
    - records with links whose authority is missing. Such a record is neither created nor
      replaced before its links resolve, but its other fields are corrected, so it can be in
      both frames; its queue row then has no action;
    - creates that ``target.gate_creates`` holds, as the record may be published already.
    """
    narrow_target_copies(t, keys)
    live = t.records().join(keys, KEY, "left_semi")
    waiting = materialize(A.unresolved_counts(live, t.auths()).filter("n_unresolved > 0").select(*KEY))
    acts = materialize(actions(t, keys))
    gated = TG.gate_creates(acts.filter("action = 'create'").select(*KEY), t.target_pages())
    whole = materialize(
        acts.filter(F.col("action").isin("create", "replace")).join(waiting, KEY, "left_semi").select(*KEY)
        .unionByName(gated.filter("outcome = 'hold'").select(*KEY)).distinct())
    capped = materialize(O.cap_updates(acts.join(whole, KEY, "left_anti"), limit, queue_on=True))
    over = capped.filter(F.col("outcome") == "queue").select(*KEY, "action", "export_type", "mode")
    held = acts.join(whole, KEY, "left_semi").select(*over.columns)
    rest = waiting.join(held.unionByName(over), KEY, "left_anti").select(
        *KEY, *(F.lit(None).cast("string").alias(c) for c in over.columns[2:]))
    return capped.filter(F.col("outcome") == "send"), over.unionByName(held).unionByName(rest)


def submissions(t: Tables, send: DataFrame, run_start) -> DataFrame:
    """Outbox rows with their payload (``outbox.submission_outbox``) and the action of each."""
    return O.submission_outbox(send.join(payload_xml(t, send), KEY, "left"), run_start).join(
        send.select("record_type", F.col("id").alias("record_id"), "action"), ["record_type", "record_id"])


def sync_run(spark: SparkSession, folder: str, since=P.SYNC_SINCE, to=P.SYNC_TO, limit: int = P.UPDATE_LIMIT,
             job: str = P.SYNC_JOB, run_start=P.RUN_START, force: bool = True) -> DataFrame:
    """One sync run over the window from ``since`` to ``to`` and the job's queue.

    At most ``limit`` actions are submitted with their payload; the rest are queued, and keys
    that the run checked leave the queue (see ``plan_run``). Columns: RUN_COLUMNS. Outcomes: 'gate',
    one row with the verdict on the job's last submission as its action (``monitoring.delivery_gate``);
    'send'; 'log' for the rows of the export log, one a submission and one end marker a record type;
    'queue' for keys the next run takes up; 'settled' for keys that were queued and are done.

    Without ``force`` the run only returns the gate's row, and does nothing, until the public copy
    has taken in the job's last submission.
    """
    gate = materialize(delivery_gate(spark, folder).filter(F.col("source") == job).select(
        F.lit("gate").alias("outcome"), "record_type", "record_id", F.col("verdict").alias("action"), "source", "time"))
    if not force and not gate.filter("action = 'proceed'").take(1):
        return _run_rows(gate)
    t = Tables(spark, folder)
    keys = materialize(sync_selection(t, since, to, job))
    send, held = plan_run(t, keys, limit)
    sent = materialize(submissions(t, send, run_start).drop("xml").withColumn("source", F.lit(job)))
    logged = O.unanswered_log_rows(sent)
    done = queued_keys(t.queue(), job).join(held, KEY, "left_anti").withColumn("outcome", F.lit("settled"))
    kept = held.withColumn("outcome", F.lit("queue")).unionByName(done, allowMissingColumns=True).withColumnRenamed(
        "id", "record_id").withColumns({"export_start": F.to_timestamp(F.lit(str(run_start))), "source": F.lit(job)})
    rows = _run_rows(gate)
    for more in (sent.withColumn("outcome", F.lit("send")), logged.withColumn("outcome", F.lit("log")), kept):
        rows = rows.unionByName(_run_rows(more))
    return rows


def _run_rows(rows: DataFrame) -> DataFrame:
    """The rows with RUN_COLUMNS, null where they lack one."""
    return rows.select(*((F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name)
                         for name, kind in (column.split() for column in RUN_COLUMNS.split(", "))))


def cap_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Create and delete actions bounded to ``UPDATE_LIMIT`` per run; the rest are queued."""
    t = Tables(spark, folder)
    acts = TG.reconcile_missing_only(presence(t))
    return O.cap_updates(acts, P.UPDATE_LIMIT, queue_on=True).select("record_type", "id", "action", "outcome")


def queue_capped_updates(spark: SparkSession, folder: str, queue_folder: str, version: str) -> str:
    """Write the next queue version with the actions ``cap_updates`` held back."""
    t = Tables(spark, folder)
    capped = cap_updates(spark, folder).filter(F.col("outcome") == "queue")
    added = O.backlog_add(t.queue(), O.queue_entries(capped, P.SYNC_JOB, P.RUN_START))
    return O.write_queue_version(added, queue_folder, version)


def gate_creates(spark: SparkSession, folder: str) -> DataFrame:
    """Records to create, held back while their part of the saved snapshot is incomplete."""
    t = Tables(spark, folder)
    creates = TG.reconcile_missing_only(presence(t)).filter("action = 'NEW'").select(*KEY)
    return TG.gate_creates(creates, t.target_pages())


def held_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Records seen and declared of each collection whose creates are held back."""
    return TG.search_coverage(Tables(spark, folder).target_pages()).filter("NOT complete").drop("complete")


def queue_held_creates(spark: SparkSession, folder: str, queue_folder: str, version: str) -> str:
    """Write the next queue version with the creates that ``gate_creates`` holds back."""
    held = gate_creates(spark, folder).filter("outcome = 'hold'")
    added = O.backlog_add(Tables(spark, folder).queue(), O.queue_entries(held, P.SYNC_JOB, P.RUN_START))
    return O.write_queue_version(added, queue_folder, version)


def submission_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Create and delete actions as submission rows of the run."""
    t = Tables(spark, folder)
    # The payloads read the actions several times; the saved pages are parsed once for all.
    acts = materialize(TG.reconcile_missing_only(presence(t)).withColumn("export_type", F.col("action")))
    xml = payload_xml(t, acts.withColumn("action", F.when(F.col("action") == "NEW", "create").otherwise("delete")))
    return O.submission_outbox(acts.join(xml, KEY, "left"), P.RUN_START).drop("xml")


def write_submission_outbox(spark: SparkSession, folder: str, outbox_folder: str, run_id: str) -> str:
    """Write the run's submissions keyed by run, so a retry repeats its export ids."""
    return O.write_outbox(submission_outbox(spark, folder), outbox_folder, run_id)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per record type: keys checked, tombstones, actions, and actions already queued."""
    t = Tables(spark, folder)
    checked = C.change_set(t.records(), t.files(), t.history(), P.SYNC_SINCE, P.SYNC_TO)
    acts = TG.reconcile_missing_only(presence(t))
    return O.run_summary(checked, acts, t.queue())


def cap_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The export job's selection (bibs updated since the window start) capped at
    ``EXPORT_LIMIT`` records by id; the rest are queued."""
    bibs = Tables(spark, folder).bibs()
    sel = bibs.filter(F.col("updated") >= F.to_timestamp(F.lit(P.EXPORT_SINCE))).select("id")
    return O.cap_selection(sel, P.EXPORT_LIMIT)


def queue_capped_selection(spark: SparkSession, folder: str, queue_folder: str, version: str) -> str:
    """Write the next queue version with the records ``cap_selection`` held back."""
    t = Tables(spark, folder)
    q = cap_selection(spark, folder).filter(F.col("outcome") == "queue").withColumn("record_type", F.lit("bib"))
    added = O.backlog_add(t.queue(), O.queue_entries(q, P.EXPORT_JOB, P.RUN_START))
    return O.write_queue_version(added, queue_folder, version)


def backlog_drain(spark: SparkSession, folder: str) -> DataFrame:
    """The sync selection of bibs (updated since the drain bound) topped up with every bib the
    sync job queued; queued deletions come back as tombstones."""
    t = Tables(spark, folder)
    sel = t.bibs().filter(F.col("updated") >= F.to_timestamp(F.lit(P.DRAIN_SINCE))).select("id")
    return O.backlog_drain(sel, t.queue(), t.records(), t.history(), P.SYNC_JOB, "bib", 0)
