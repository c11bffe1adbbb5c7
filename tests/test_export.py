"""Whole-record export of the catalogue's own golden cases: two bibs, two authorities and one
stored file (all made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfsync import schema as S
from shelfsync.operators import authorities as A
from shelfsync.operators import files as FL
from shelfsync.operators import rewrite as R
from shelfsync.sources.marcxml import record_xml

from .records import field, fields_of, record, sub, ts

URL = "https://test uri identifier"


@pytest.fixture()
def catalogue(spark):
    auths = record(spark, [
        (1, ts(2025, 1, 1), "u", [("001", "1")], [field("100", sub("a", "name_1"))]),
        (2, ts(2025, 1, 1), "u", [], [field("100", sub("a", "name_2"))]),
    ], "auth")
    bibs = record(spark, [
        (1, ts(2025, 1, 1), "u", [("001", "1"), ("005", "20250101000000.0"), ("008", "x")],
         [field("191", sub("a", "TEST/1")), field("245", sub("a", "title_1")), field("700", sub("a", None, 1))]),
        (2, ts(2025, 1, 1), "u", [], [field("245", sub("a", "title_2")), field("700", sub("a", None, 2))]),
        (3, ts(2025, 1, 1), "u", [], [field("561", sub("u", "test uri identifier"))]),
    ], "bib")
    files = spark.createDataFrame([
        ("f1", "test 1", [("symbol", "TEST/1"), ("uri", "test uri identifier")], ["EN"], "text/plain", None,
         "test uri identifier", 9, ts(2025, 1, 1), None)], S.FILE)
    blacklist = spark.createDataFrame([("NOT/LISTED",)], "symbol string")
    return bibs, auths, files, blacklist


def export(bibs, auths, files, blacklist):
    out = R.clean_values(FL.transform_bibs(A.fill_links(bibs, auths), files, blacklist))
    return {r.id: r for r in out.collect()}


def by_tag(row):
    return sorted(fields_of(row), key=lambda f: f[0])


def test_bib_with_symbol_file_and_link(catalogue):
    out = export(*catalogue)
    assert by_tag(out[1]) == [
        ("035", " ", " ", [("a", "(DHL)1")]),
        ("191", " ", " ", [("a", "TEST/1")]),
        ("245", " ", " ", [("a", "title_1")]),
        ("700", " ", " ", [("a", "name_1")]),
        ("980", " ", " ", [("a", "BIB")]),
        ("FFT", " ", " ", [("a", URL), ("d", "English"), ("n", "TEST_1-EN.pdf")]),
    ]
    assert [c.tag for c in out[1].controlfields] == ["008"]


def test_record_xml_orders_fields_and_writes_links(catalogue):
    out = export(*catalogue)
    row = [r for r in out.values() if r.id == 2][0]
    df = catalogue[0].sparkSession.createDataFrame([(row.controlfields, row.datafields)],
                                                   "controlfields array<struct<tag:string,value:string>>, "
                                                   "datafields " + S.DATAFIELDS.simpleString())
    xml = df.select(record_xml(F.col("controlfields"), F.col("datafields")).alias("x")).first().x
    assert xml == ('<record><datafield tag="035" ind1=" " ind2=" "><subfield code="a">(DHL)2</subfield></datafield>'
                   '<datafield tag="245" ind1=" " ind2=" "><subfield code="a">title_2</subfield></datafield>'
                   '<datafield tag="700" ind1=" " ind2=" "><subfield code="a">name_2</subfield>'
                   '<subfield code="0">(DHLAUTH)2</subfield></datafield>'
                   '<datafield tag="980" ind1=" " ind2=" "><subfield code="a">BIB</subfield></datafield></record>')


def test_blacklisted_symbol_keeps_record_without_file(catalogue):
    bibs, auths, files, _ = catalogue
    listed = bibs.sparkSession.createDataFrame([("TEST/1",), ("TEST/1",)], "symbol string")
    out = export(bibs, auths, files, listed)
    assert "FFT" not in [f[0] for f in fields_of(out[1])]
    assert ("245", " ", " ", [("a", "title_1")]) in fields_of(out[1])


def test_uri_attachment_named_from_file(catalogue):
    out = export(*catalogue)
    assert by_tag(out[3]) == [
        ("035", " ", " ", [("a", "(DHL)3")]),
        ("561", " ", " ", [("u", "test uri identifier")]),
        ("980", " ", " ", [("a", "BIB")]),
        ("FFT", " ", " ", [("a", URL), ("d", "English"), ("n", ".test_1")]),
    ]


def test_authority_classified(catalogue):
    _, auths, _, _ = catalogue
    out = {r.id: r for r in R.transform_auths(auths).collect()}
    assert fields_of(out[1]) == [
        ("100", " ", " ", [("a", "name_1")]),
        ("035", " ", " ", [("a", "(DHLAUTH)1")]),
        ("980", " ", " ", [("a", "AUTHORITY")]),
        ("980", " ", " ", [("a", "PERSONAL")]),
    ]
    assert out[1].controlfields == []
