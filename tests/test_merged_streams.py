"""Streams whose result must not depend on how the rows arrive: in any order, split over runs,
with a restart between. The records, files, submissions and callbacks are made up for the test."""

from __future__ import annotations

import os

import pytest

from shelfsync import schema as S
from shelfsync.streaming.silent import silent_submissions_stream

from .records import field, sub, ts

SCHEMAS = {"bib_records": S.STORED_RECORD, "auth_records": S.STORED_RECORD, "file_store": S.FILE,
           "deletion_history": S.DELETION, "export_log": S.EXPORT_LOG, "import_callbacks": S.CALLBACK}


def day(number):
    return ts(2025, 6, number)


def bib(n, when, *more, title="t", user="u"):
    return "bib_records", (n, when, user, [], [field("245", sub("a", title)), *more])


def stored(n, uri, when, symbol=None):
    return "file_store", (n, None, [("symbol", symbol)] if symbol else [], ["EN"], None, None, uri, 1, when, None)


def logged(n, when, code=200, export_id=None):
    return "export_log", ("sync_job", "bib", n, export_id, "UPDATE", ts(2025, 6, 1), None, when, code, None, None)


def called(n, when, export_id=None, start=None):
    return "import_callbacks", (when, "bib", n, (export_id, start), [])


def run_in_parts(spark, folder, parts, stream):
    """The stream's result after each part of the rows has been added, in a run of its own."""
    for part in parts:
        for table, schema in SCHEMAS.items():
            rows = [row for name, row in part if name == table]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))
        result = stream(spark, folder, os.path.join(folder, "state"))
    return sorted(map(tuple, result.collect()))


CHANGES = [
    bib(1, day(1)), bib(1, day(5)), logged(1, day(3)),  # edited after it was sent
    bib(2, day(1)), logged(2, day(3)), logged(2, day(4), code=500),  # in step
    bib(3, day(1), field("191", sub("a", "A/1"))), logged(3, day(3)), stored("f1", "x/1", day(7), "A/1"),
    bib(4, day(2), field("561", sub("u", "x/2"))), stored("f2", "x/2", day(2)),  # never sent; equal times
    bib(5, day(9), title="Work in Progress: x"), bib(6, day(9), user="batch_edit_1"),
    ("deletion_history", ("bib", 7, (day(4), "u"), None)), ("deletion_history", ("bib", 8, (day(4), "HZN"), None)),
    ("deletion_history", ("bib", 2, (day(9), "u"), None)),  # live
    ("auth_records", (1, day(2), None, [], [])),
]
OUTSTANDING = [("auth", 1, "modified", day(2), None), ("bib", 1, "modified", day(5), day(3)), ("bib", 3, "files", day(7), day(3)),
               ("bib", 4, "modified", day(2), None), ("bib", 7, "deleted", day(4), None)]

SUBMISSIONS = [
    logged(1, day(2), export_id="e1"), called(1, day(3), "e1"),  # answered at the very end of the day
    logged(2, day(2), export_id="e2"), called(2, day(4), "e2"), called(2, day(1), "other"),  # too late
    logged(3, day(2)), called(3, day(2), None, "2025-06-01 00:00:00.123"), logged(4, day(2)), called(4, day(2), None, "2025-06-02 00:00:00"),
    logged(5, day(2), code=500), logged(6, ts(2026, 1, 1)), logged(4, day(2)),
]


@pytest.mark.parametrize("rows, stream, expected", [
    (SUBMISSIONS, silent_submissions_stream, [
        ("sync_job", "bib", n, export_id, ts(2025, 6, 1), day(2), day(3)) for n, export_id in ((2, "e2"), (4, None))])])
def test_order_and_restarts_change_nothing(spark, tmp_path, rows, stream, expected):
    assert run_in_parts(spark, str(tmp_path / "once"), [rows], stream) == expected
    backwards = rows[::-1]
    assert run_in_parts(spark, str(tmp_path / "parts"), [backwards[:4], backwards[4:9], [], backwards[9:]], stream) == expected
