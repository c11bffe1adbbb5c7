"""Spark schemas of the record model and its side tables."""

from __future__ import annotations

from pyspark.sql import types as T

SUBFIELD = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("xref", T.LongType()),
])
DATAFIELD = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("ind1", T.StringType()),
    T.StructField("ind2", T.StringType()),
    T.StructField("subfields", T.ArrayType(SUBFIELD)),
])
CONTROLFIELD = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("value", T.StringType()),
])
CONTROLFIELDS = T.ArrayType(CONTROLFIELD)
DATAFIELDS = T.ArrayType(DATAFIELD)

# Stored catalogue records (one table per record type).
STORED_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("updated", T.TimestampType()),
    T.StructField("user", T.StringType()),
    T.StructField("controlfields", CONTROLFIELDS),
    T.StructField("datafields", DATAFIELDS),
])

# One schema for source records, tombstones and public-copy records.
RECORD = T.StructType([T.StructField("record_type", T.StringType())] + STORED_RECORD.fields)

FILE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("identifiers", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("languages", T.ArrayType(T.StringType())),
    T.StructField("mimetype", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("updated", T.TimestampType()),
])

# Deletions, and restores, of records.
DELETION = T.StructType([
    T.StructField("record_type", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("deleted", T.StructType([
        T.StructField("time", T.TimestampType()), T.StructField("user", T.StringType())])),
    T.StructField("restored", T.StructType([T.StructField("time", T.TimestampType())])),
])

EXPORT_LOG = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("export_id", T.StringType()),
    T.StructField("export_type", T.StringType()),
    T.StructField("export_start", T.TimestampType()),
    T.StructField("export_end", T.TimestampType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("response_code", T.IntegerType()),
    T.StructField("response_text", T.StringType()),
    T.StructField("xml", T.StringType()),
])

# Import results that the public copy reports.
CALLBACK = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("nonce", T.StructType([
        T.StructField("export_id", T.StringType()), T.StructField("export_start", T.StringType())])),
    T.StructField("results", T.ArrayType(T.StructType([T.StructField("success", T.BooleanType())]))),
])

QUEUE = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("record_id", T.LongType()),
])

# A MARC21 slim search page of the public copy, as read by from_xml.
MARCXML_PAGE_DDL = (
    "search_id string, total bigint, collection struct<record: array<struct<"
    "controlfield: array<struct<_tag:string,_VALUE:string>>, "
    "datafield: array<struct<_tag:string,_ind1:string,_ind2:string,"
    "subfield:array<struct<_code:string,_VALUE:string>>>>>>>"
)
# What tells whether saved pages are complete; a page that does not parse fills _corrupt_record.
MARCXML_SUMMARY_DDL = (
    "search_id string, total string, collection struct<record: array<struct<"
    "controlfield: array<struct<_tag:string,_VALUE:string>>>>>, _corrupt_record string"
)
# One record element.
MARCXML_RECORD_DDL = (
    "controlfield array<struct<_tag:string,_VALUE:string>>, "
    "datafield array<struct<_tag:string,_ind1:string,_ind2:string,"
    "subfield:array<struct<_code:string,_VALUE:string>>>>"
)
