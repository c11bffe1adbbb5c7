"""Whole runs over the smallest snapshot: the gate before a sync, its log rows, and the queue."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfsync.plans import attachments, sync
from shelfsync.sources.tables import Tables


def keys(rows):
    return {(r.record_type, r.record_id) for r in rows}


def test_an_export_sends_and_settles_queued_records(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    t = Tables(spark, folder)
    rows = attachments.export_submissions(spark, folder).collect()
    by = {route: keys(r for r in rows if r.route == route) for route in ("outbox", "queue", "settled", "log")}
    waiting = t.queue().filter("source = 'export_job'").select("record_type", F.col("record_id").alias("id"))
    drafts = t.records().filter("lower(to_json(datafields)) LIKE '%work in progress%'").select("record_type", "id")
    live = {tuple(r) for r in waiting.join(t.records(), ["record_type", "id"], "left_semi").join(
        drafts, ["record_type", "id"], "left_anti").select("record_type", "id").collect()}
    assert live and live <= by["outbox"] | by["queue"]
    queued = keys(t.queue().collect())
    assert by["outbox"] & queued <= by["settled"] and not by["queue"] & by["settled"]
    assert {key for key in by["log"] if key[1] is not None} == by["outbox"]
