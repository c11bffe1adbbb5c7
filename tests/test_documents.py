"""Tag-keyed JSON documents: records written as documents read back unchanged (fields grouped
by tag in order of first appearance), including odd rows; the rows are made up for the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfsync import schema as S
from shelfsync.sources import records as REC

from .records import field, sub, ts


def by_tag(datafields):
    order = {}
    for f in datafields:
        order.setdefault(f.tag, len(order))
    return sorted(datafields, key=lambda f: order[f.tag])


def test_documents_round_trip(spark, data_root, tmp_path):
    odd = spark.createDataFrame([
        (1, ts(2025, 3, 1, 12, 30, 5), None, [("001", "1"), ("008", 'x"y')],
         [field("245", sub("a", ' Tom & "J" '), ind2="0"), field("700", sub("a", None, 7), sub("d", None, 7)),
          field("245", sub("b", "")), field("FFT", sub("a", "https://h/x y.pdf"))]),
        (2, ts(2025, 3, 2), "", [], []),
        (3, ts(2025, 3, 3), "batch_edit_x", [], [field("650", sub("a", "Café"), ind1="_", ind2=None)]),
    ], S.STORED_RECORD).select(F.lit("bib").alias("record_type"), "*")
    stored = spark.read.parquet(os.path.join(data_root, "sf0.001", "auth_records.parquet")).select(
        F.lit("auth").alias("record_type"), "*")
    for records, record_type in ((odd, "bib"), (stored, "auth")):
        path = str(tmp_path / record_type)
        REC.records_to_documents(records).write.text(path)
        back = {r.id: r for r in REC.scan_record_documents(spark, path, record_type).collect()}
        for r in records.collect():
            b = back[r.id]
            assert (b.updated, b.user, b.controlfields) == (r.updated, r.user, r.controlfields)
            assert b.datafields == by_tag(r.datafields)


def test_document_with_extended_json_date(spark):
    # A made-up document as a document store exports it, with its update time as {"$date": ...}.
    doc = ('{"_id": 7, "updated": {"$date": "2025-03-01T12:00:00.5Z"}, "user": "u", '
           '"245": [{"indicators": [" ", "0"], "subfields": [{"code": "a", "value": "T"}]}], '
           '"700": [{"indicators": ["1", " "], "subfields": [{"code": "a", "xref": 3}]}]}')
    row = REC.documents_to_records(spark.createDataFrame([(doc,)], "value string"), "bib").first()
    assert (row.id, row.user, str(row.updated)) == (7, "u", "2025-03-01 12:00:00.500000")
    assert [(f.tag, f.ind1, f.ind2, [(x.code, x.value, x.xref) for x in f.subfields]) for f in row.datafields] == [
        ("245", " ", "0", [("a", "T", None)]), ("700", "1", " ", [("a", None, 3)])]
