"""What the saved pages of the public copy decide: held creates and surplus files. All pages,
records and files are made up for the test."""

from __future__ import annotations

from shelfsync import schema as S
from shelfsync.config import DEFAULT
from shelfsync.operators import target as TG
from shelfsync.plans import public_copy

from .records import field, record, sub, ts


def page(total, *records, search="s1", end="</collection></response>"):
    declared = f"<total>{total}</total>" if total is not None else ""
    return f"<response><search_id>{search}</search_id>{declared}<collection>{''.join(records)}{end}"


def outcomes(spark, *pages):
    """What happens to one create of each record type."""
    saved = spark.createDataFrame(pages, "collection string, xml string")
    creates = spark.createDataFrame([("bib", 1), ("auth", 2)], "record_type string, id bigint")
    return {r.record_type: r.outcome for r in TG.gate_creates(creates, saved).collect()}


def test_creates_wait_for_whole_searches(spark):
    one = '<record><controlfield tag="001">7</controlfield></record>'
    whole = ("auth", page(1, one))
    assert outcomes(spark, whole, ("bib", page(2, one)), ("bib", page(2, one))) == {"auth": "create", "bib": "create"}
    # Another search of the same collection lacks a record, though the sum would do.
    assert outcomes(spark, whole, ("bib", page(1, one, one, one)), ("bib", page(2, one, search="s2"))) == {
        "auth": "create", "bib": "hold"}
    assert outcomes(spark, whole, ("bib", page(None, one)))["bib"] == "hold"
    assert outcomes(spark, whole)["bib"] == "hold"


def test_a_page_that_does_not_parse_holds_creates(spark):
    one = '<record><controlfield tag="001">7</controlfield></record>'
    for broken in (page(1, one, end=""), "", None):
        assert outcomes(spark, ("auth", page(1, one)), ("bib", page(1, one)), ("bib", broken)) == {
            "auth": "create", "bib": "hold"}


def test_surplus_files(spark, tmp_path):
    links = ["kept.pdf", "old%20draft.pdf"]
    offered = "".join(
        f'<datafield tag="856" ind1=" " ind2=" "><subfield code="u">https://{DEFAULT.target_host}/record/7/{name}</subfield>'
        "</datafield>" for name in links)
    xml = page(1, '<record><controlfield tag="001">7</controlfield><datafield tag="035" ind1=" " ind2=" ">'
                  f'<subfield code="a">(DHL)1</subfield></datafield>{offered}</record>')
    tables = {
        "bib_records": record(spark, [(1, ts(2025, 1, 1), "u", [], [
            field("191", sub("a", "A/1")), field("856", sub("u", "https://www.example.com/x/kept.pdf"))])]),
        "file_store": spark.createDataFrame([], S.FILE),
        "symbol_blacklist": spark.createDataFrame([("A/1",)], "symbol string"),
        "target_pages": spark.createDataFrame([(1, "bib", xml)], "page_id bigint, collection string, xml string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert [tuple(r) for r in public_copy.surplus_public_files(spark, str(tmp_path)).collect()] == [
        (1, 7, "old draft.pdf", True)]
    patch = public_copy.surplus_file_patches(spark, str(tmp_path)).first()
    assert (patch.ident, patch.filename, patch.ext, patch.command) == ("(DHL)1", "old draft.pdf", ".pdf", "EXPUNGE")
