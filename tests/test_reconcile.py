"""MARCXML round trips and reconciliation properties on small made-up catalogues.

A record reconciled with its own published form yields no action; editing, adding or
decomposing values in the published copy yields exactly the expected patch.
"""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F
from shelfsync.config import DEFAULT
from shelfsync.functions.marc import datafield, subfield
from shelfsync.operators import authorities as A
from shelfsync.operators import rewrite as R
from shelfsync.sources import marcxml as MX

from .records import field, fields_of, record, sub, ts

ODD = 'Tom & Jerry <b> "q" '


@pytest.fixture()
def catalogue(spark):
    auths = record(spark, [(7, ts(2025, 1, 1), "u", [], [field("100", sub("a", "Zoë"), sub("d", "1900-"))])], "auth")
    bibs = record(spark, [
        (1, ts(2025, 5, 1), "u", [], [field("245", sub("a", ODD)), field("700", sub("a", None, 7), sub("d", None, 7)),
                                      field("650", sub("a", "Café"), ind2="7")]),
        (2, ts(2025, 5, 1), "u", [], [field("245", sub("a", "Русский текст")), field("520", sub("a", "  "))]),
        (3, ts(2025, 5, 1), "u", [], [field("245", sub("a", "plain")), field("500", sub("a", "x")),
                                      field("500", sub("a", "x"))]),
    ], "bib")
    return bibs, auths


def published(bibs, auths, edit=None):
    """The exported records as the public copy would hold them: 001 = 1000 + id."""
    out = R.clean_values(R.classify_records(R.rekey_identifiers(A.fill_links(bibs, auths)).drop("n_unresolved")))
    out = out.withColumn("controlfields", F.array(F.struct(F.lit("001").alias("tag"),
                                                           (F.col("id") + 1000).cast("string").alias("value"))))
    if edit is not None:
        out = edit(out)
    recs = out.select(MX.record_xml(F.col("controlfields"), F.col("datafields"), write_id=True).alias("x"))
    body = "".join(r.x for r in recs.collect())
    xml = f"<response><search_id>s</search_id><total>3</total>{MX.COLLECTION_OPEN}{body}</collection></response>"
    return bibs.sparkSession.createDataFrame([(1, "bib", ts(2026, 1, 1), xml)],
                                             "page_id bigint, collection string, fetched timestamp, xml string")


def test_marcxml_round_trip(catalogue):
    bibs, auths = catalogue
    parsed = MX.target_records(published(bibs, auths))
    got = {r.target_id - 1000: r for r in parsed.collect()}
    assert got[1].source_id == 1
    assert ("245", " ", " ", [("a", ODD)]) in fields_of(got[1])
    assert ("700", " ", " ", [("a", "Zoë"), ("d", "1900-"), ("0", "(DHLAUTH)7")]) in fields_of(got[1])
    assert [f[0] for f in fields_of(got[2])] == ["035", "245", "980"]


def stored_file(file_id, name, uri, size, symbol=None):
    return (file_id, name, [("symbol", symbol)] if symbol else [], ["EN"], "application/pdf", None, uri, size,
            ts(2025, 1, 1), None)


def held_files(*files):
    """An edit of the published form: the copy of every record holds these (name, size) files."""
    def edit(df):
        links = [datafield("856", F.array(subfield("s", str(size)), subfield(
            "u", f"https://{DEFAULT.target_host}/record/1/files/{name}"))) for name, size in files]
        return df.withColumn("datafields", F.concat("datafields", F.array(*links)))
    return edit
