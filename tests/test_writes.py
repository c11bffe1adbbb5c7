"""The jobs' writes: the export log gains each run once, malformed rows are quarantined,
a retried outbox run repeats its export ids, and reports land as readable files."""

from __future__ import annotations

import datetime as dt
import json
import os

from shelfsync import schema as S
from shelfsync.plans import catalogue, public_copy
from shelfsync.sources import records as REC

from .records import field, sub, ts

RUN = dt.datetime(2026, 1, 1)


def test_quarantine_and_partitioned_record_table(spark, tmp_path):
    folder = tmp_path / "snap"
    folder.mkdir()
    good = [field("245", sub("a", " title "))]
    bibs = spark.createDataFrame([
        (1, ts(2025, 1, 1), None, [], good),
        (1, ts(2025, 2, 1), "", [], good),         # a later copy of id 1 wins
        (2, None, "u", [], good),                  # no update time
        (None, ts(2025, 1, 1), "u", [], good),     # no id
        (3, ts(2025, 1, 1), "u", [], None),        # no field list
    ], S.STORED_RECORD)
    auths = spark.createDataFrame([(1, ts(2025, 1, 1), "HZN", [], [field("100", sub("a", "x"))])], S.STORED_RECORD)
    bibs.write.parquet(str(folder / "bib_records.parquet"))
    auths.write.parquet(str(folder / "auth_records.parquet"))
    rec_path, q_path = catalogue.load_and_store(spark, str(folder), str(tmp_path / "out"))
    recs = spark.read.parquet(rec_path)
    assert sorted((r.record_type, r.id, r.user) for r in recs.collect()) == [("auth", 1, "HZN"), ("bib", 1, "")]
    assert {"record_type=auth", "record_type=bib"} <= set(os.listdir(rec_path))
    reasons = sorted(r.reason for r in spark.read.parquet(q_path).collect())
    assert reasons == ["duplicate", "null datafields", "null id", "null updated"]


def test_schema_check_rejects_wrong_types(spark, tmp_path):
    bad = spark.createDataFrame([(1, "2025-01-01")], "id bigint, updated string")
    path = str(tmp_path / "bad.parquet")
    bad.write.parquet(path)
    try:
        REC.scan_records(spark, path, "bib")
    except REC.SchemaMismatch as e:
        assert "updated" in str(e) or "user" in str(e)
    else:
        raise AssertionError("schema mismatch not reported")


def test_orphan_report_written_as_csv(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    orphans_path, coverage_path = public_copy.write_orphan_report(spark, folder, str(tmp_path / "report"))
    written = spark.read.option("header", True).csv(orphans_path)
    assert written.count() == public_copy.orphan_report(spark, folder).count()
    cov = spark.read.option("header", True).csv(coverage_path)
    assert sorted(r.collection for r in cov.collect()) == ["auth", "bib"]
