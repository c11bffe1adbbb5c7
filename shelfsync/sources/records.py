"""Loading catalogue records into the one nested record schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsync import schema as S

RECORD_COLUMNS = ["record_type", "id", "updated", "user", "controlfields", "datafields"]


class SchemaMismatch(ValueError):
    """A stored record table does not have the record model's columns and types."""


def check_record_schema(df: DataFrame, name: str) -> None:
    """Fail fast if a stored record table lacks a column or holds it with another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in S.STORED_RECORD.fields:
        if f.name not in have:
            raise SchemaMismatch(f"{name}: missing column {f.name}")
        if have[f.name].simpleString() != f.dataType.simpleString():
            raise SchemaMismatch(f"{name}: column {f.name} is {have[f.name].simpleString()}, "
                                 f"expected {f.dataType.simpleString()}")


def scan_records(spark: SparkSession, path: str, record_type: str, fmt: str = "parquet") -> DataFrame:
    """Read one record type from Parquet (or JSON lines with the same layout).

    Adds ``record_type`` so bibs and authorities can share a frame keyed by (record_type, id).
    """
    reader = spark.read.schema(S.STORED_RECORD) if fmt == "json" else spark.read
    df = reader.format(fmt).load(path)
    check_record_schema(df, path)
    return df.select(F.lit(record_type).alias("record_type"), *[c for c in RECORD_COLUMNS if c != "record_type"])


def validate_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (accepted, quarantined).

    A row is rejected if id, updated or the datafields list is null. Of several rows with
    one (record_type, id), the latest ``updated`` is kept and the others are quarantined
    with reason 'duplicate'. Text is kept byte for byte.
    """
    reason = (F.when(F.col("id").isNull(), "null id")
              .when(F.col("updated").isNull(), "null updated")
              .when(F.col("datafields").isNull(), "null datafields"))
    tagged = records.withColumn("_reason", reason)
    valid = tagged.filter(F.col("_reason").isNull())
    # One shuffle on the key ranks copies; unique keys pass straight through.
    w = Window.partitionBy("record_type", "id").orderBy(F.col("updated").desc(), F.col("user").asc_nulls_last())
    ranked = valid.withColumn("_rank", F.row_number().over(w))
    accepted = ranked.filter(F.col("_rank") == 1).drop("_rank", "_reason")
    dupes = ranked.filter(F.col("_rank") > 1).drop("_rank").withColumn("_reason", F.lit("duplicate"))
    quarantined = tagged.filter(F.col("_reason").isNotNull()).unionByName(dupes).withColumnRenamed("_reason", "reason")
    return accepted, quarantined


def load_source_records(spark: SparkSession, bib_path: str, auth_path: str) -> tuple[DataFrame, DataFrame]:
    """Both record types, validated, with ``n_fields``; returns (records, quarantined)."""
    raw = scan_records(spark, bib_path, "bib").unionByName(scan_records(spark, auth_path, "auth"))
    accepted, quarantined = validate_records(raw)
    return accepted.withColumn("n_fields", F.size("datafields")), quarantined


def write_records(records: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the record table partitioned by record type, sorted by id within files."""
    (records.repartition("record_type", "id").sortWithinPartitions("record_type", "id")
     .write.mode(mode).partitionBy("record_type").parquet(path))


# ---------------------------------------------------------------- tag-keyed JSON documents

DOC_FIELDS = "array<struct<indicators:array<string>,subfields:array<struct<code:string,value:string,xref:bigint>>>>"
TAG = r"^[0-9A-Za-z]{3}$"


def documents_to_records(docs: DataFrame, record_type: str) -> DataFrame:
    """Records from tag-keyed JSON documents, one document per row in column ``value``.

    A document holds ``_id``, ``updated`` (ISO text, or ``{"$date": ...}``), ``user`` and one
    key per tag: control tags (``00x``) map to a list of values, the others to a list of
    ``{"indicators": [i1, i2], "subfields": [{"code", "value" | "xref"}]}``. Fields keep the
    document's tag order and their order within a tag. Parsed with ``from_json`` on the JVM.
    """
    doc = F.from_json(F.col("value"), "map<string,string>")
    entries = F.filter(F.map_entries(doc), lambda e: e["key"].rlike(TAG))
    controls = F.flatten(F.transform(
        F.filter(entries, lambda e: e["key"].startswith("00")),
        lambda e: F.transform(F.from_json(e["value"], "array<string>"),
                              lambda v: F.struct(e["key"].alias("tag"), v.alias("value")))))
    datas = F.flatten(F.transform(
        F.filter(entries, lambda e: ~e["key"].startswith("00")),
        lambda e: F.transform(F.from_json(e["value"], DOC_FIELDS), lambda f: F.struct(
            e["key"].alias("tag"), F.get(f["indicators"], 0).alias("ind1"), F.get(f["indicators"], 1).alias("ind2"),
            f["subfields"].alias("subfields")))))
    updated_text = F.coalesce(F.get_json_object(doc["updated"], "$['$date']"), doc["updated"])
    return docs.select(
        F.lit(record_type).alias("record_type"), doc["_id"].try_cast("bigint").alias("id"),
        F.try_to_timestamp(updated_text).alias("updated"), doc["user"].alias("user"),
        controls.cast(S.CONTROLFIELDS).alias("controlfields"), datas.cast(S.DATAFIELDS).alias("datafields"))


def scan_record_documents(spark: SparkSession, path: str, record_type: str) -> DataFrame:
    """Read a folder of JSON-lines document dumps (one document per line) as records."""
    return documents_to_records(spark.read.text(path), record_type)


def records_to_documents(records: DataFrame) -> DataFrame:
    """Tag-keyed JSON documents of records (column ``value``), the layout
    ``documents_to_records`` reads: tags in order of first appearance, fields of one tag in
    record order."""
    def tag_json(tag):
        controls = F.transform(F.filter("controlfields", lambda c: c["tag"] == tag), lambda c: c["value"])
        fields = F.transform(F.filter("datafields", lambda f: f["tag"] == tag), lambda f: F.struct(
            F.array(f["ind1"], f["ind2"]).alias("indicators"), f["subfields"].alias("subfields")))
        body = F.when(tag.startswith("00"), F.to_json(controls)).otherwise(F.to_json(fields))
        return F.concat(F.to_json(F.array(tag)).substr(F.lit(2), F.length(F.to_json(F.array(tag))) - 2),
                        F.lit(":"), body)
    tags = F.array_distinct(F.concat(F.transform("controlfields", lambda c: c["tag"]),
                                     F.transform("datafields", lambda f: f["tag"])))
    head = F.concat(F.lit('{"_id":'), F.col("id").cast("string"),
                    F.lit(',"updated":"'), F.date_format("updated", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit('"'),
                    F.when(F.col("user").isNotNull(), F.concat(F.lit(',"user":'), F.to_json(F.array("user")).substr(
                        F.lit(2), F.length(F.to_json(F.array("user"))) - 2))).otherwise(F.lit("")))
    body = F.array_join(F.transform(tags, tag_json), ",")
    return records.select(F.concat(head, F.when(F.size(tags) > 0, F.concat(F.lit(","), body)).otherwise(F.lit("")),
                                   F.lit("}")).alias("value"))
