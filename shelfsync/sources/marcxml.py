"""MARC21 slim XML in and out.

Saved search pages of the public copy are parsed with ``from_xml`` and an explicit schema
(inference would type tag 035 as a number and trim values). Output XML is built with
string functions, so subfields that are empty on purpose (they delete a field) survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync import schema as S
from shelfsync.config import DEFAULT, SiteConfig
from shelfsync.functions.marc import controlfield_value, field_links, values
from shelfsync.functions.times import wall_time_to_utc

XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "nullValue": "\u0000"}


def _record_from_xml(rec: Column) -> tuple[Column, Column]:
    controls = F.transform(F.coalesce(rec["controlfield"], F.array()),
                           lambda c: F.struct(c["_tag"].alias("tag"), F.coalesce(c["_VALUE"], F.lit("")).alias("value")))
    datas = F.transform(
        F.coalesce(rec["datafield"], F.array()),
        lambda d: F.struct(
            d["_tag"].alias("tag"),
            F.coalesce(d["_ind1"], F.lit(" ")).alias("ind1"),
            F.coalesce(d["_ind2"], F.lit(" ")).alias("ind2"),
            F.transform(F.coalesce(d["subfield"], F.array()),
                        lambda s: F.struct(s["_code"].alias("code"),
                                           F.coalesce(s["_VALUE"], F.lit("")).alias("value"),
                                           F.lit(None).cast("bigint").alias("xref"))).alias("subfields")))
    return (controls.cast(S.CONTROLFIELDS), datas.cast(S.DATAFIELDS))


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per ``<record>`` of each saved page, in page order.

    Columns: page_id, record_type (page collection), rec_pos, total (declared by the page),
    target_id (001), controlfields, datafields. ``$0`` stays an ordinary subfield.
    """
    parsed = pages.select("page_id", "collection",
                          F.from_xml("xml", S.MARCXML_PAGE_DDL, XML_OPTIONS).alias("r"))
    recs = parsed.select("page_id", F.col("collection").alias("record_type"), F.col("r.total").alias("total"),
                         F.posexplode(F.coalesce(F.col("r.collection.record"), F.array())).alias("rec_pos", "rec"))
    controls, datas = _record_from_xml(F.col("rec"))
    out = recs.select("page_id", "record_type", "rec_pos", "total",
                      controls.alias("controlfields"), datas.alias("datafields"))
    return out.withColumn("target_id", F.expr("try_cast(" + _cf001() + " as bigint)"))


def page_summary(pages: DataFrame) -> DataFrame:
    """Per saved page: page_id, record_type (collection), declared total, records on the page."""
    parsed = pages.select("page_id", F.col("collection").alias("record_type"),
                          F.from_xml("xml", S.MARCXML_PAGE_DDL, XML_OPTIONS).alias("r"))
    return parsed.select("page_id", "record_type", F.col("r.total").alias("total"),
                         F.coalesce(F.size(F.col("r.collection.record")), F.lit(0)).alias("n_records"))


def page_searches(pages: DataFrame) -> DataFrame:
    """Per saved page: record_type, search_id, declared total, records, and whether it parses."""
    page = F.from_xml("xml", S.MARCXML_SUMMARY_DDL, XML_OPTIONS)
    parsed = pages.select(F.col("collection").alias("record_type"), "xml", page.alias("r"))
    whole = F.col("xml").isNotNull() & F.col("r._corrupt_record").isNull()
    return parsed.select("record_type", "r.search_id", F.col("r.total").try_cast("bigint").alias("total"),
                         F.when(whole, F.coalesce(F.size("r.collection.record"), F.lit(0))).otherwise(0).alias("n_records"),
                         whole.alias("parses"))


def _cf001() -> str:
    return "get(filter(controlfields, c -> c.tag = '001'), 0).value"


def read_marcxml(pages: DataFrame) -> DataFrame:
    """Saved MARCXML pages as nested records: page_id, target_id, controlfields, datafields."""
    return parse_pages(pages).select("page_id", "target_id", "controlfields", "datafields")


# A record element without content, and what a text up to the next "</record" holds of records.
EMPTY_RECORD = r"<record(?:\s[^>]*)?/>"
RECORD_START = rf"(?s){EMPTY_RECORD}|<record[\s>].*"


def read_marcxml_files(spark: SparkSession, path: str) -> DataFrame:
    """MARCXML collection files (UTF-8) as nested records: target_id, controlfields, datafields,
    and a column for each partition folder (``collection=bib/``) that the files lie in.

    One row per ``<record>`` element, wherever line breaks are. Files are cut at the records'
    end tags, which Spark's text reader finds from any offset, so many tasks share one large
    file and none holds more than a record. A record that does not parse has no fields. Comments
    and CDATA sections must not hold record tags.
    """
    pieces = spark.read.text(path, lineSep="</record")
    folders = [c for c in pieces.columns if c != "value"]
    found = pieces.select(*folders, F.explode(F.regexp_extract_all("value", F.lit(RECORD_START), F.lit(0))).alias("xml"))
    whole = F.when(F.col("xml").rlike(f"^{EMPTY_RECORD}$"), F.col("xml")).otherwise(F.concat("xml", F.lit("</record>")))
    controls, datas = _record_from_xml(F.col("rec"))
    return (found.select(*folders, F.from_xml(whole, S.MARCXML_RECORD_DDL, XML_OPTIONS).alias("rec"))
            .select(*folders, controls.alias("controlfields"), datas.alias("datafields"))
            .select(*folders, F.expr("try_cast(" + _cf001() + " as bigint)").alias("target_id"), "controlfields", "datafields"))


def source_key(record_type: Column, datafields: Column, config: SiteConfig = DEFAULT) -> Column:
    """Catalogue id of a published record: the integer after the prefix in the first 035$a
    that starts with '(DHL'; null if there is none or it is not an integer."""
    first = F.get(F.filter(values("035", "a", datafields), lambda v: v.startswith("(DHL")), 0)
    prefix = F.when(record_type == "bib", F.lit(config.bib_prefix)).otherwise(F.lit(config.auth_prefix))
    rest = F.when(first.startswith(prefix), F.substring(first, F.length(prefix) + 1, 1 << 30))
    return F.when(rest.rlike(r"^[+-]?[0-9]+$"), rest.try_cast("bigint"))


def is_marked_deleted(datafields: Column) -> Column:
    """True if some 980 has $a or $c equal to DELETED."""
    return F.exists(F.filter(datafields, lambda f: f["tag"] == "980"),
                    lambda f: F.exists(f["subfields"], lambda s: s["code"].isin("a", "c") & (s["value"] == "DELETED")))


def target_records(pages: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Parsed public-copy records with their source key, UTC update time and deletion mark."""
    recs = parse_pages(pages)
    return recs.select(
        "page_id", "record_type", "rec_pos", "total", "target_id",
        source_key(F.col("record_type"), F.col("datafields"), config).alias("source_id"),
        controlfield_value("005").alias("raw_005"),
        wall_time_to_utc(controlfield_value("005"), config.target_time_zone).alias("updated_utc"),
        is_marked_deleted(F.col("datafields")).alias("is_deleted"),
        "controlfields", "datafields")


def ingest_target_pages(pages: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """One row per published record: page, type, target id, source id, UTC time, deletion mark, field count."""
    t = target_records(pages, config)
    return t.select("page_id", "record_type", "target_id", "source_id", "updated_utc", "is_deleted",
                    F.size("datafields").alias("n_fields"))


# ---------------------------------------------------------------- writing

def xml_escape(text: Column) -> Column:
    """Escape text for an XML element or attribute ('&' first)."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for old, new in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def record_xml(controlfields: Column, datafields: Column, link_prefix: str = DEFAULT.auth_prefix,
               write_id: bool = False) -> Column:
    """One ``<record>`` element: fields ordered by tag (stable), links written as a last ``$0``.

    A linked subfield whose value could not be resolved is left out; the field's ``$0`` (one
    per authority it links, usually one) still goes out.
    Control field 001 is written only with ``write_id``.
    """
    controls = F.filter(controlfields, lambda c: F.lit(write_id) | (c["tag"] != "001"))
    ctl = F.transform(F.array_sort(F.transform(controls, lambda c, i: F.struct(c["tag"].alias("t"), i.alias("i"), c.alias("c")))),
                      lambda x: F.concat(F.lit('<controlfield tag="'), xml_escape(x["c"]["tag"]), F.lit('">'),
                                         xml_escape(F.coalesce(x["c"]["value"], F.lit(""))), F.lit("</controlfield>")))

    def sub_xml(s):
        return F.concat(F.lit('<subfield code="'), xml_escape(s["code"]), F.lit('">'),
                        xml_escape(s["value"]), F.lit("</subfield>"))

    def field_xml(f):
        subs = F.transform(F.filter(f["subfields"], lambda s: s["value"].isNotNull()), sub_xml)
        links = F.transform(field_links(f),
                            lambda x: F.concat(F.lit('<subfield code="0">'), xml_escape(F.lit(link_prefix)),
                                               x.cast("string"), F.lit("</subfield>")))
        return F.concat(F.lit('<datafield tag="'), xml_escape(f["tag"]), F.lit('" ind1="'),
                        xml_escape(F.coalesce(f["ind1"], F.lit(" "))), F.lit('" ind2="'),
                        xml_escape(F.coalesce(f["ind2"], F.lit(" "))), F.lit('">'),
                        F.array_join(subs, ""), F.array_join(links, ""), F.lit("</datafield>"))

    ordered = F.array_sort(F.transform(datafields, lambda f, i: F.struct(f["tag"].alias("t"), i.alias("i"), f.alias("f"))))
    dat = F.transform(ordered, lambda x: field_xml(x["f"]))
    return F.concat(F.lit("<record>"), F.array_join(ctl, ""), F.array_join(dat, ""), F.lit("</record>"))


COLLECTION_OPEN = '<collection xmlns="http://www.loc.gov/MARC21/slim">'
COLLECTION_CLOSE = "</collection>"


def write_marcxml(records: DataFrame, path: str, config: SiteConfig = DEFAULT) -> None:
    """Write one MARCXML collection file per output partition.

    Every file is a complete ``<collection>`` (an empty partition still writes the element),
    so a reader can load the folder file by file. Records are written sorted by (record_type, id).
    """
    lines = (records.select("record_type", "id",
                            record_xml(F.col("controlfields"), F.col("datafields"), config.auth_prefix).alias("x"))
             .repartitionByRange("record_type", "id").sortWithinPartitions("record_type", "id"))

    def frame(batches):
        import pandas as pd
        yield pd.DataFrame({"value": [COLLECTION_OPEN]})
        for b in batches:
            if len(b):
                yield pd.DataFrame({"value": b["x"].astype(str)})
        yield pd.DataFrame({"value": [COLLECTION_CLOSE]})

    lines.mapInPandas(frame, "value string").write.mode("overwrite").text(path)
