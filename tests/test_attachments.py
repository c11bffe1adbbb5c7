"""File-host links turned into attachments, their names, and bulk payload packing. The records and URLs are made up for the test."""

from __future__ import annotations

import random
import re

from shelfsync import schema as S
from shelfsync.config import DEFAULT
from shelfsync.operators import files as FL

from .records import field, record, sub, ts

HOST = DEFAULT.file_hosts[0]
# Each link's url and language mark, and the attachment that it becomes: url, name, tiff, label.
LINKS = [
    ("https://{}/docs/a b.pdf", None, "https://{}/docs/a%20b.pdf", "a_b.pdf", False, None),
    ("https://{}/docs/a.b.c.pdf ", "Eng", "https://{}/docs/a.b.c.pdf", "a-b-c.pdf_", False, "English"),
    ("http://{}/x/[draft] v1.tiff", "Français", "http://{}/x/%5Bdraft%5D%20v1.tiff", "^draft^_v1.tiff", True, "Français"),
    ("https://{}/x/report.pdf", "Eng", "https://{}/x/report.pdf", "report.pdf", False, "English"),
    ("https://{}/y/report.pdf", None, "https://{}/y/report.pdf", "report_6.pdf", False, None),
]


def test_file_links_become_attachments(spark):
    fields = [field("856", sub("u", link[0].format(HOST)), *([sub("3", link[1])] if link[1] else [])) for link in LINKS]
    fields.insert(2, field("856", sub("u", "https://www.example.com/elsewhere.pdf")))
    bibs = record(spark, [(1, ts(2025, 1, 1), "u", [], fields)], "bib")
    offsets = spark.createDataFrame([(1, 2)], "id bigint, n_before int")
    got = FL.link_attachments(bibs, offsets).orderBy("field_pos").collect()
    assert [(r.url, r.name, r.tiff, r.lang) for r in got] == [(url.format(HOST), *rest) for _, _, url, *rest in LINKS]


def distinct_names(given):
    names = []
    for at, name in enumerate(given):
        base, dot, ending = name.rpartition(".") if "." in name else (name, "", "")
        number = at
        while name in names:
            choice = f"{base}_{number}{dot}{ending}"
            name, number = (name, number + 1) if choice in given or choice in names else (choice, number)
        names.append(name)
    return names


def test_names_are_unique_within_a_record(spark):
    chosen = random.Random(4)
    records = [["a.pdf", "a_3.pdf", "a_3.pdf", "a.pdf", "a_3_1.pdf"], ["a.pdf", "a.pdf", "a_1.pdf"], ["A.1_2-EN.pdf"] * 3, [".x", ".x"], ["bare", "bare"]]
    records += [[chosen.choice(["b.pdf", "b_1.pdf", "b_2.pdf", "b_5.pdf", "c.d.pdf"]) for _ in range(12)] for _ in range(20)]
    rows = [(at, place, name, f"url {place}") for at, given in enumerate(records) for place, name in enumerate(given)]
    named = FL.unique_names(spark.createDataFrame(rows, "id bigint, place int, name string, url string"), ["place"])
    got = sorted((r.id, r.pos, r.name, r.url) for r in named.collect())
    assert got == [(at, place, name, f"url {place}") for at, given in enumerate(records) for place, name in enumerate(distinct_names(given))]


def test_files_by_uri_are_renamed_only_if_the_whole_name_repeats(spark):
    stored = [(f"f{at}", name, [], ["EN"], None, None, f"h.org/{at}", 1, ts(2025, 1, 1), None)
              for at, name in enumerate(["a.pdf", "a.doc", "a.pdf"])]
    bibs = record(spark, [(1, ts(2025, 1, 1), "u", [], [field("561", *(sub("u", f"h.org/{at}") for at in range(3)))])], "bib")
    got = FL.uri_attachments(bibs, spark.createDataFrame(stored, S.FILE)).orderBy("n").collect()
    assert [r.name for r in got] == ["a.pdf", "a.doc", "a_2.pdf"]


def test_records_stay_out_of_the_symbol_joins(spark, capsys):
    bibs = record(spark, [(1, ts(2025, 1, 1), "u", [], [field("191", sub("a", "A/1"))])], "bib")
    blacklist = spark.createDataFrame([("B/1",)], "symbol string")
    FL.symbol_attachments(bibs, spark.createDataFrame([], S.FILE), blacklist).explain("formatted")
    shuffles = [step for step in capsys.readouterr().out.split("\n\n") if ") Exchange" in step and "Input" in step]
    assert shuffles and not [step for step in shuffles if "datafields#" in step]
