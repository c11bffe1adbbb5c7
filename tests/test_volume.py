"""What the jobs send between tasks and store grows no faster than it must."""

from __future__ import annotations

import os
from shelfsync.plans import attachments, catalogue, public_copy, sync
from shelfsync.sources.tables import Tables
from tests.records import field, sub


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled(df, capsys) -> list[str]:
    """The plan's shuffles, each with the columns that go through it."""
    df.explain("formatted")
    return [step for step in capsys.readouterr().out.split("\n\n") if ") Exchange" in step and "Input" in step]


def test_headings_are_not_broadcast(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job in (catalogue.resolve_authorities, catalogue.write_marcxml):
        assert "SortMergeJoin [xref" in plan_of(job(spark, folder))


def test_whole_bibs_are_shuffled_once(spark, data_root, capsys):
    steps = shuffled(attachments.transformed_bibs(Tables(spark, os.path.join(data_root, "sf0.001"))), capsys)
    assert len([step for step in steps if "controlfields#" in step]) == 1


def test_the_outbox_parses_the_saved_pages_once(spark, data_root):
    assert "from_xml" not in plan_of(sync.submission_outbox(spark, os.path.join(data_root, "sf0.001"))).lower()


def test_surplus_files_choose_copies_without_their_control_fields(spark, data_root, monkeypatch):
    monkeypatch.setattr(public_copy, "target_copies", None)
    public_copy.surplus_public_files(spark, os.path.join(data_root, "sf0.001"))


def test_backfill_compares_records_without_shuffling_them_first(spark, data_root, monkeypatch):
    seen, compare = [], sync.compared
    monkeypatch.setattr(sync, "compared", lambda t, records=None: seen.append(plan_of(records)) or compare(t, records))
    sync.backfill_ranges(spark, os.path.join(data_root, "sf0.001"))
    assert len(seen) == 1 and "Exchange" not in seen[0]
