"""MARCXML files come back whole, however Spark splits them. All records are made up for the test."""

from __future__ import annotations

import os

import pytest

from shelfsync.plans import public_copy
from shelfsync.sources.marcxml import COLLECTION_CLOSE, COLLECTION_OPEN, read_marcxml, read_marcxml_files, write_marcxml

from .records import field, fields_of, record, sub, ts

RECORDS = [
    '<record><controlfield tag="001">1</controlfield><datafield tag="245" ind1="1" ind2=" ">'
    '<subfield code="a"> Résumé &amp; 中文 &lt;/record&gt; </subfield><subfield code="b"/></datafield></record>',
    '<record>\n  <controlfield tag="001">2</controlfield>\n  <datafield tag="500" ind1=" " ind2=" ">\n'
    '    <subfield code="a">two\nlines</subfield><subfield code="0">(X)7</subfield></datafield>\n</record >',
    "<record/>",
    '<record type="a/b"><datafield tag="980" ind1=" " ind2=" "/></record>',
    '<record><controlfield tag="001">x</controlfield></record>',
    "<record></record>",
]


def rows(df):
    return sorted((str(r.target_id), [tuple(c) for c in r.controlfields], fields_of(r)) for r in df.collect())


@pytest.fixture
def split_size(spark):
    """Sets the size of file splits for one test."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    yield lambda size: [spark.conf.set(n, v) for n, v in zip(names, (str(size), "0"))]
    for n, v in before.items():
        spark.conf.set(n, v)


@pytest.mark.parametrize("between", ["", "\n", "\r\n  "])
def test_no_record_is_lost_cut_or_read_twice(spark, tmp_path, split_size, between):
    path = tmp_path / "saved.xml"
    path.write_bytes(between.join([COLLECTION_OPEN, *RECORDS, *RECORDS, COLLECTION_CLOSE]).encode())
    page = f"<response><collection>{''.join(RECORDS * 2)}</collection></response>"
    want = rows(read_marcxml(spark.createDataFrame([(1, "bib", page)], "page_id bigint, collection string, xml string")))
    assert len(want) == 12
    for size in (1 << 20, 211, 97, 64, 41):
        split_size(size)
        found = read_marcxml_files(spark, str(path))
        assert rows(found) == want, size
    assert found.rdd.getNumPartitions() > 7


def test_written_records_come_back(spark, tmp_path):
    bibs = record(spark, [(i, ts(2025, 1, 1), "u", [("008", f"c{i}")], [
        field("245", sub("a", f"Title {i} <&> \"x\""), ind1="1"), field("500", sub("a", ""))]) for i in range(50)], "bib")
    write_marcxml(bibs, str(tmp_path / "out"))
    found = read_marcxml_files(spark, str(tmp_path / "out"))
    assert sorted(map(fields_of, found.collect())) == sorted(map(fields_of, bibs.collect()))


def test_orphans_of_saved_files(spark, tmp_path):
    def saved(target_id, key):
        return (f'<record><controlfield tag="001">{target_id}</controlfield><datafield tag="035" ind1=" " ind2=" ">'
                f'<subfield code="a">{key}</subfield></datafield></record>')

    for name in ("bib_records", "auth_records"):
        record(spark, [(1, ts(2025, 1, 1), "u", [], [])]).write.parquet(str(tmp_path / f"{name}.parquet"))
    for collection, records in (("bib", saved(7, "(DHL)1") + saved(8, "(DHL)2")), ("auth", saved(9, "(DHLAUTH)3"))):
        os.makedirs(tmp_path / "saved" / f"collection={collection}")
        (tmp_path / "saved" / f"collection={collection}" / "all.xml").write_text(COLLECTION_OPEN + records + COLLECTION_CLOSE)
    found = public_copy.orphans_in_files(spark, str(tmp_path), str(tmp_path / "saved"))
    assert {tuple(r) for r in found.collect()} == {("bib", 8, 2), ("auth", 9, 3)}
