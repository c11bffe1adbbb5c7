"""Stored files and the attachments (FFT fields) export adds to bibs.

Attachments are computed as narrow manifest rows (id, order, url, label, name, ...) with
joins on symbol or URI, then folded into records with one join on the record key. The
"latest file" lookups are hash aggregations with map-side partial aggregation, so a symbol
or URI with many versions never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.config import DEFAULT, SiteConfig
from shelfsync.functions.marc import datafield, subfield, values, values_multi
from shelfsync.session import salted_lookup
from shelfsync.functions.names import (clean_filename, last_segment, link_host, numbered_name, rebuild_file_url,
                                       symbol_file_name, url_path)

FILE_COLS = ["file_id", "uri", "size", "timestamp", "filename", "languages"]


def _file_struct(files: DataFrame) -> Column:
    return F.struct(F.col("id").alias("file_id"), "uri", "size", "timestamp", "filename", "languages")


def _newest(file_col: Column) -> Column:
    """Greatest timestamp, ties by smallest file id."""
    return F.min_by(file_col, F.struct((-F.unix_micros(file_col["timestamp"])).alias("t"),
                                       file_col["file_id"].alias("i")))


def symbol_identifiers(files: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """(file struct, symbol): one row per non-placeholder symbol identifier of a file."""
    ids = files.select(_file_struct(files).alias("file"), F.explode("identifiers").alias("ident"))
    return ids.filter((F.col("ident.type") == "symbol")
                      & ~F.col("ident.value").isin(list(config.placeholder_symbols))).select(
        "file", F.col("ident.value").alias("symbol"))


def latest_by_uri(files: DataFrame, uris: DataFrame | None = None) -> DataFrame:
    """Newest file per URI: uri, file (struct). With ``uris`` (column ``uri``) only files
    with one of those URIs are looked at, so an export of a few records does not aggregate
    the whole file store."""
    if uris is not None:
        files = files.join(uris.select("uri").distinct(), "uri", "left_semi")
    return files.groupBy("uri").agg(_newest(_file_struct(files)).alias("file"))


def latest_by_symbol_lang(files: DataFrame, config: SiteConfig = DEFAULT,
                          symbols: DataFrame | None = None) -> DataFrame:
    """Newest file per (symbol, language): symbol, lang, file (struct). With ``symbols``
    (column ``symbol``) only those symbols are looked up."""
    s = symbol_identifiers(files, config)
    if symbols is not None:
        s = salted_lookup(s, symbols.select("symbol").distinct(), ["symbol"], ["file.file_id"], "left_semi")
    s = s.select("symbol", "file", F.explode("file.languages").alias("lang"))
    return s.groupBy("symbol", "lang").agg(_newest(F.col("file")).alias("file"))


def latest_files(files: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Both lookups as one table: kind ('uri' or 'symbol'), symbol, lang, uri, file_id, timestamp."""
    by_uri = latest_by_uri(files).select(F.lit("uri").alias("kind"), F.lit(None).cast("string").alias("symbol"),
                                         F.lit(None).cast("string").alias("lang"), "uri",
                                         F.col("file.file_id").alias("file_id"), F.col("file.timestamp").alias("timestamp"))
    by_sym = latest_by_symbol_lang(files, config).select(
        F.lit("symbol").alias("kind"), "symbol", "lang", F.lit(None).cast("string").alias("uri"),
        F.col("file.file_id").alias("file_id"), F.col("file.timestamp").alias("timestamp"))
    return by_uri.unionByName(by_sym)


def embargoed_ids(bibs: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Ids of bibs with a 191$a on the blacklist (exact match) or an 091$a equal to RES."""
    syms = bibs.select("id", F.explode(values("191", "a")).alias("symbol"))
    listed = syms.join(blacklist.select("symbol").distinct(), "symbol", "left_semi").select("id")
    res = bibs.filter(F.array_contains(values("091", "a"), "RES")).select("id")
    return listed.unionByName(res).distinct()


def flag_embargoed(bibs: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Bibs with an ``embargoed`` flag; it suppresses symbol attachments only."""
    flagged = embargoed_ids(bibs, blacklist).withColumn("embargoed", F.lit(True))
    return (bibs.join(flagged, "id", "left")
            .withColumn("embargoed", F.coalesce(F.col("embargoed"), F.lit(False))))


def _labels(config: SiteConfig) -> Column:
    return F.create_map(*[F.lit(x) for pair in config.languages for x in pair])


def _lang_order(config: SiteConfig) -> Column:
    return F.create_map(*[F.lit(x) for i, (code, _) in enumerate(config.languages) for x in (code, i)])


def bib_symbols(bibs: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """(id, sym_pos, symbol): non-placeholder 191$a then 191$z values, first position per symbol."""
    return _first_places(bibs.select("id", values_multi("191", ["a", "z"]).alias("all_symbols")), config)


def _first_places(symbols: DataFrame, config: SiteConfig) -> DataFrame:
    s = symbols.select("id", F.posexplode("all_symbols").alias("sym_pos", "symbol"))
    s = s.filter(F.col("symbol").isNotNull() & ~F.col("symbol").isin(list(config.placeholder_symbols)))
    return s.groupBy("id", "symbol").agg(F.min("sym_pos").alias("sym_pos"))


def symbol_attachments(bibs: DataFrame, files: DataFrame, blacklist: DataFrame,
                       config: SiteConfig = DEFAULT) -> DataFrame:
    """One attachment per (bib, language): the newest file of the first symbol (record order)
    that has a file in that language. Embargoed bibs get none.

    Columns: id, lang, file_id, url, label, name, size, lang_order.
    """
    # Only the symbols go through the joins, not the records.
    symbols = bibs.select("id", values_multi("191", ["a", "z"]).alias("all_symbols")).filter(F.size("all_symbols") > 0)
    live = symbols.join(embargoed_ids(bibs, blacklist), "id", "left_anti")
    syms = _first_places(live, config)
    latest = latest_by_symbol_lang(files, config, syms).filter(F.col("lang").isin(config.language_codes))
    hits = salted_lookup(syms, latest, ["symbol"], ["id", "sym_pos"], "inner")
    hits = hits.withColumn("file", F.struct("file.file_id", "file.uri", "file.size"))
    per_lang = hits.groupBy("id", "lang").agg(F.min_by(F.col("file"), F.col("sym_pos")).alias("file"))
    out = per_lang.join(live, "id")
    return out.select(
        "id", "lang", F.col("file.file_id").alias("file_id"),
        F.concat(F.lit("https://"), F.col("file.uri")).alias("url"),
        F.element_at(_labels(config), F.col("lang")).alias("label"),
        symbol_file_name(F.col("all_symbols"), F.col("lang")).alias("name"),
        F.col("file.size").alias("size"),
        F.element_at(_lang_order(config), F.col("lang")).alias("lang_order"))


def select_with_files(bibs: DataFrame, files: DataFrame, blacklist: DataFrame,
                      config: SiteConfig = DEFAULT) -> DataFrame:
    """Bibs that receive at least one symbol attachment (URI and link files do not count)."""
    return bibs.join(symbol_attachments(bibs, files, blacklist, config).select("id").distinct(), "id", "left_semi")


def number_repeats(rows: DataFrame, order_col: str, place_col: str) -> DataFrame:
    """Put ``_<place>`` into each name that an earlier row of the record has too."""
    earlier = F.collect_list("name").over(
        Window.partitionBy("id").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("name", F.when(F.array_contains(earlier, F.col("name")), numbered_name(
        F.col("name"), F.col(place_col))).otherwise(F.col("name")))


def uri_attachments(bibs: DataFrame, files: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """One attachment per 561$u that names a stored file: the newest file with that URI.

    Columns: id, n (0-based among the bib's matching 561$u), file_id, url, langs, name.
    """
    uris = bibs.select("id", F.posexplode(values("561", "u")).alias("u_pos", "uri")).filter(F.col("uri").isNotNull())
    hits = salted_lookup(uris, latest_by_uri(files, uris), ["uri"], ["id", "u_pos"], "inner")
    w = Window.partitionBy("id").orderBy("u_pos")
    labels = _labels(config)
    rows = hits.select(
        "id", "u_pos", (F.row_number().over(w) - 1).cast("int").alias("n"),
        F.col("file.file_id").alias("file_id"),
        F.concat(F.lit("https://"), F.col("file.uri")).alias("url"),
        F.array_join(F.transform("file.languages", lambda x: F.coalesce(F.element_at(labels, x), F.lit(""))), ", ").alias("langs"),
        clean_filename(F.coalesce(F.col("file.filename"), last_segment(F.col("uri")))).alias("name"))
    return number_repeats(rows, "n", "n").select("id", "n", "file_id", "url", "langs", "name")


def file_links(bibs: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """856s on a file host as attachments: rebuilt URL, cleaned last URL segment as the name,
    'tiff' marker for .tiff paths, language from a non-empty $3 ('Eng' -> 'English').

    Columns: id, field_pos, url, name, tiff, lang.
    """
    f = bibs.select("id", F.posexplode("datafields").alias("field_pos", "f")).filter(F.col("f.tag") == "856")
    u = F.get(F.filter("f.subfields", lambda s: s["code"] == "u"), 0)["value"]
    three = F.get(F.filter("f.subfields", lambda s: s["code"] == "3"), 0)["value"]
    f = f.select("id", "field_pos", F.coalesce(u, F.lit("")).alias("u"), F.coalesce(three, F.lit("")).alias("three"))
    return f.filter(link_host(F.col("u")).isin(list(config.file_hosts))).select(
        "id", "field_pos", rebuild_file_url(F.col("u")).alias("url"), clean_filename(last_segment(F.col("u"))).alias("name"),
        (F.element_at(F.split(url_path(F.col("u")), r"\.", -1), -1) == "tiff").alias("tiff"),
        F.when(F.col("three") == "Eng", "English").when(F.col("three") != "", F.col("three")).alias("lang"))


def link_attachments(bibs: DataFrame, offsets: DataFrame | None = None, config: SiteConfig = DEFAULT) -> DataFrame:
    """The bibs' ``file_links`` with their places, and repeated names numbered by place.

    ``offsets`` (id, n_before) gives the number of attachments the bib already has; places go on
    from there. Columns: id, field_pos, place, url, name, tiff, lang.
    """
    order = Window.partitionBy("id").orderBy("field_pos")
    rows = file_links(bibs, config).withColumn("place", (F.row_number().over(order) - 1).cast("int"))
    if offsets is not None:
        rows = rows.join(offsets, "id", "left").withColumn("place", F.col("place") + F.coalesce("n_before", F.lit(0)))
    return number_repeats(rows, "field_pos", "place").select("id", "field_pos", "place", "url", "name", "tiff", "lang")


def attachment_manifest(bibs: DataFrame, files: DataFrame, blacklist: DataFrame,
                        config: SiteConfig = DEFAULT) -> DataFrame:
    """Every attachment export adds to a bib, in the order of its FFT fields.

    Columns: id, pos (from 0), origin ('symbol', 'uri', 'link'), url, label, name (unique within
    the bib), tiff, file_id, source_pos (856 field position for links).
    """
    def rows(found: DataFrame, origin: int, order: str, label: str, tiff: Column, file_id: Column, source_pos: Column) -> DataFrame:
        return found.select("id", F.lit(origin).alias("_origin"), F.col(order).cast("int").alias("_order"), "url",
                            F.col(label).alias("label"), "name", tiff.alias("tiff"), file_id.cast("string").alias("file_id"),
                            source_pos.cast("int").alias("source_pos"))

    no, none = F.lit(False), F.lit(None)
    found = rows(symbol_attachments(bibs, files, blacklist, config), 0, "lang_order", "label", no, F.col("file_id"), none)
    found = found.unionByName(rows(uri_attachments(bibs, files, config), 1, "n", "langs", no, F.col("file_id"), none))
    found = found.unionByName(rows(file_links(bibs, config), 2, "field_pos", "lang", F.col("tiff"), none, F.col("field_pos")))
    origins = F.array(*map(F.lit, ("symbol", "uri", "link")))
    return unique_names(found, ["_origin", "_order"]).withColumn("origin", F.get(origins, F.col("_origin"))).select(
        "id", "pos", "origin", "url", "label", "name", "tiff", "file_id", "source_pos")


def unique_names(attachments: DataFrame, order: list[str]) -> DataFrame:
    """Number each record's attachments (pos, from 0) and make their names unique in the record.

    Symbol, URI and link attachments are named by their own rules, so a URI file can carry the
    very name a symbol file got; in the public copy one would replace the other. A name that an
    earlier attachment has gets ``_<k>`` before its last dot, k being the smallest number from
    the attachment's pos up that gives a name no attachment of the record has. All others stay.
    """
    rest = [c for c in attachments.columns if c not in ("id", *order)]
    rows = attachments.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(*order, *rest))).alias("_rows"))
    given = F.transform("_rows", lambda row: row["name"])

    def named(names: Column, row: Column) -> Column:
        at = F.size(names)
        free = F.array_except(F.transform(F.sequence(at, at + 2 * F.size("_given")), lambda k: numbered_name(row, k)),
                              F.concat("_given", names))
        return F.concat(names, F.array(F.when(F.array_contains(names, row), F.get(free, F.lit(0))).otherwise(row)))

    # An earlier attachment with the same given name has kept it or left it to one before it.
    names = F.aggregate("_given", F.array().cast("array<string>"), named)
    return (rows.withColumn("_given", given).withColumn("_names", names)
            .select("id", F.posexplode(F.arrays_zip("_rows", "_names")).alias("pos", "_row"))
            .select("id", "pos", *(F.col(f"_row._rows.{c}").alias(c) for c in [*order, *rest] if c != "name"),
                    F.col("_row._names").alias("name")))


def unpublished_files(bibs: DataFrame, files: DataFrame, blacklist: DataFrame, config: SiteConfig = DEFAULT) -> DataFrame:
    """Stored files that no export of ``bibs`` attaches: file_id, uri, size, reason.

    Reasons: 'unnamed' if no bib names the file by symbol or 561 URI; 'embargoed' if only embargoed
    bibs name it, by symbol; else 'passed_over', mostly for a newer file. 856 links don't count.
    """
    # Which file is the newest doesn't depend on these columns, so the lookups need not carry them.
    bare = files.withColumns({"size": F.lit(None).cast("bigint"), "filename": F.lit(None).cast("string")})
    by_name = bare.withColumn("uri", F.lit(None).cast("string"))
    attached = (symbol_attachments(bibs, by_name, blacklist, config).select("file_id")
                .unionByName(uri_attachments(bibs, bare, config).select("file_id")).distinct())
    barred = embargoed_ids(bibs, blacklist).withColumn("barred", F.lit(True))
    symbols = (bib_symbols(bibs, config).join(barred, "id", "left")
               .groupBy("symbol").agg(F.bool_and(F.coalesce("barred", F.lit(False))).alias("barred")))
    by_symbol = (salted_lookup(symbol_identifiers(files, config).select("file.file_id", "symbol"), symbols, ["symbol"],
                               ["file_id"], "inner").groupBy("file_id").agg(F.bool_and("barred").alias("barred")))
    by_uri = bibs.select(F.explode(values("561", "u")).alias("uri")).distinct().withColumn("by_uri", F.lit(True))
    left = files.select(F.col("id").alias("file_id"), "uri", "size").join(attached, "file_id", "left_anti")
    left = salted_lookup(left.join(by_symbol, "file_id", "left"), by_uri, ["uri"], ["file_id"])
    reason = (F.when(F.col("by_uri") | ~F.col("barred"), "passed_over").when(F.col("barred"), "embargoed")
              .otherwise("unnamed"))
    return left.select("file_id", "uri", "size", reason.alias("reason"))


def fft_field(row: Column) -> Column:
    """FFT data field of a manifest row: $a url, $d label (if any), $n name, $r tiff (if any)."""
    subs = F.array_compact(F.array(
        subfield("a", row["url"]),
        F.when(row["label"].isNotNull() & (row["origin"] != "link"), subfield("d", row["label"])),
        subfield("n", row["name"]),
        F.when(row["tiff"], subfield("r", F.lit("tiff"))),
        F.when((row["origin"] == "link") & row["label"].isNotNull(), subfield("d", row["label"])),
    ))
    return datafield("FFT", subs)


def attachment_fields(bibs: DataFrame) -> DataFrame:
    """The bibs with nothing but the data fields that decide on attachments, at their places;
    null holds the places of the others."""
    return bibs.select("record_type", "id", F.transform("datafields", lambda f: F.when(
        f["tag"].isin("091", "191", "561", "856"), f)).alias("datafields"))


def manifest_by_record(manifest: DataFrame) -> DataFrame:
    """Per bib: its FFT fields in order and the positions of the 856s they replace."""
    return manifest.groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", fft_field(F.struct(
            "origin", "url", "label", "name", "tiff")).alias("fft")))), lambda x: x["fft"]).alias("ffts"),
        F.filter(F.collect_list("source_pos"), lambda p: p.isNotNull()).alias("replaced_856"))


def transform_bibs(bibs: DataFrame, files: DataFrame, blacklist: DataFrame,
                   config: SiteConfig = DEFAULT, deciding: DataFrame | None = None) -> DataFrame:
    """Whole-record export rewrite of bibs.

    Embargo check, symbol files, URI files and file-host links become FFT attachments; 001
    and 005 are removed; 035s are rekeyed; 980 BIB is written (not on tombstones). The
    attachment manifest is built from narrow rows and joined back once on the record key.
    ``deciding`` gives the bibs' ``attachment_fields``, if they are at hand.
    """
    from shelfsync.operators.rewrite import classified_datafields, is_tombstone, rekeyed_datafields
    per_bib = manifest_by_record(attachment_manifest(bibs if deciding is None else deciding, files, blacklist, config))
    # Joined on the whole key, by which filling the links has already distributed the records.
    out = bibs.join(per_bib.withColumn("record_type", F.lit("bib")), ["record_type", "id"], "left")
    tomb = is_tombstone(F.col("datafields"))
    rekeyed = rekeyed_datafields(F.col("datafields"), F.col("id"), F.lit(config.bib_prefix))
    out = (out.withColumn("controlfields", F.filter("controlfields", lambda c: ~c["tag"].isin("001", "005")))
           .withColumn("_tomb", tomb)
           .withColumn("datafields", F.concat(F.filter(rekeyed, lambda f, i: ~F.coalesce(
               F.array_contains(F.col("replaced_856"), i), F.lit(False))),
               F.coalesce(F.col("ffts"), F.array().cast("array<struct<tag:string,ind1:string,ind2:string,subfields:array<struct<code:string,value:string,xref:bigint>>>>")))))
    out = out.withColumn("datafields", F.when(F.col("_tomb"), F.col("datafields"))
                         .otherwise(classified_datafields(F.col("datafields"), F.array(F.lit("BIB")))))
    return out.drop("ffts", "replaced_856", "_tomb")
