"""Benchmark decontamination by a positional inverted index of the documents' words.

The index holds the places of only those words that tell benchmark phrases best: for each phrase
its two rarest words, as counted over all documents. Places that fit both words at the phrase's
own distance are candidates, which the documents' words then confirm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shelfsync.llm.joins import blocked_filter, spread_join, with_possible
from shelfsync.llm.tokens import ALPHANUMERIC, mix, word_hashes
from shelfsync.session import materialize

# Words are counted and chosen by the upper bits of their hashes, so that a task needs one bit
# for each of these slots, however large the benchmark. Words that share a slot only cost time.
SLOT_BITS = 20
_MARKS = [StructField("n_words", LongType()), StructField("n_hit", LongType()),
          StructField("items", ArrayType(StringType())), StructField("n_near", LongType())]


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2) -> DataFrame:
    """Add to each document how many of its words stand in phrases of the benchmark.

    ``docs`` has text and other columns, ``benchmark`` item_id and text. Words are runs of ASCII
    letters and digits and all characters beyond ASCII, A-Z lower-cased. The phrases of an item
    are its runs of ``window`` words, or all its words if it has fewer. Added are n_words, n_hit
    (words inside any occurrence of a phrase), items (the ids of items with such a phrase, as
    strings in order) and n_near: phrases whose two rarest words stand up to ``slop`` words
    nearer or farther than in the benchmark, which are reported but count as no hit.

    Null and empty texts have no words and no hits. A null item_id is the id ''. Repeated rows
    and ids are judged row by row. Columns named like the added ones are replaced.
    """
    phrases = (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
               .mapInArrow(_phrase_reader(window), "item string, phrase long, words array<long>")
               .groupBy("phrase").agg(F.first("words").alias("words"), F.collect_set("item").alias("items")))
    anchors = materialize(_anchors(docs, materialize(phrases)))
    places = _places(docs, anchors, slop)
    return _confirmed(docs, places, window)


def _slot(word: str) -> F.Column:
    return F.shiftrightunsigned(word, 64 - SLOT_BITS)


def _slots(rows: DataFrame) -> np.ndarray:
    """A flag for each slot in ``rows``; at most 2**SLOT_BITS numbers come to the driver."""
    flags = np.zeros(1 << SLOT_BITS, bool)
    flags[[row[0] for row in rows.distinct().collect()]] = True
    return np.packbits(flags)


def _anchors(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Each phrase that can occur, with its two rarest words and their offsets."""
    words = phrases.select("phrase", "items", F.size("words").alias("length"), F.posexplode("words").alias("at", "word"))
    words = words.withColumn("slot", _slot("word"))
    counts = (docs.select("text").mapInArrow(_counter(_slots(words.select("slot"))), "slot long, n long")
              .groupBy("slot").agg(F.sum("n").alias("n")))
    rarest = words.join(counts, "slot").groupBy("phrase").agg(
        F.first("items").alias("items"), F.first("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("n", "at", "word"))).alias("by_count"))
    first, second = F.col("by_count")[0], F.coalesce(F.get("by_count", F.lit(1)), F.col("by_count")[0])
    return rarest.where(F.size("by_count") == F.col("length")).select(
        "phrase", "items", "length", first["word"].alias("word"), first["at"].alias("offset"),
        first["n"].alias("n"), second["word"].alias("second"), second["at"].alias("second_offset"))


def _places(docs: DataFrame, anchors: DataFrame, slop: int) -> DataFrame:
    """Per document (by the hash of its id) the places where a phrase may stand."""
    chosen = _slots(anchors.select(_slot("word")).union(anchors.select(_slot("second"))))
    index = materialize(docs.select(F.xxhash64("doc_id").alias("doc"), "text")
                        .mapInArrow(_indexer(chosen), "word long, doc long, at int"))
    starts = (spread_join(index, anchors, ["word"], "n", ["doc", "at"])
              .withColumn("start", F.col("at") - F.col("offset"))
              .withColumn("shift", F.explode(F.sequence(F.lit(-slop), F.lit(slop))))
              .select("doc", "phrase", "items", "length", "start", "shift", F.col("second").alias("word"),
                      (F.col("start") + F.col("second_offset") + F.col("shift")).alias("at")))
    both = starts.join(index, ["word", "doc", "at"])
    return both.groupBy(F.col("doc").alias("_doc")).agg(
        F.collect_set(F.when(F.col("shift") == 0, F.struct("start", "length", "phrase", "items"))).alias("_places"),
        F.count_distinct(F.when(F.col("shift") != 0, F.col("phrase"))).alias("_near"))


def _confirmed(docs: DataFrame, places: DataFrame, window: int) -> DataFrame:
    added = [field.name for field in _MARKS]
    kept = [field for field in docs.schema if field.name not in added]
    names = [field.name for field in kept]
    places = materialize(places)
    # Only documents with candidates are shuffled to meet them.
    marked = with_possible(docs.select(*names), F.xxhash64("doc_id"), blocked_filter(places, F.col("_doc")), "_possible")
    met = (marked.where("_possible").withColumn("_doc", F.xxhash64("doc_id")).join(places, "_doc", "left")
           .select(*names, "_places", "_near"))
    clean = marked.where("NOT _possible").select(
        *names, F.lit(None).cast(places.schema["_places"].dataType).alias("_places"), F.lit(0).cast("long").alias("_near"))
    return clean.union(met).mapInArrow(_confirmer(names), StructType([*kept, *_MARKS]))


def _phrase_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` words at ``starts``."""
    hashes = np.full(len(starts), length, np.uint64)
    for at in range(length):
        hashes = mix(hashes + words[starts + at])
    return hashes


def _phrase_reader(window: int) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = word_hashes(batch.column("text"), ALPHANUMERIC)
            for item, a, b in zip(batch.column("item"), bounds, bounds[1:]):
                if length := min(window, b - a):
                    words, starts = hashes[a:b], np.arange(b - a - length + 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item.as_py()] * len(starts), pa.string()),
                         pa.array(_phrase_hashes(words, starts, length).view(np.int64)),
                         pa.array([words[s:s + length].view(np.int64) for s in starts], pa.list_(pa.int64()))],
                        ["item", "phrase", "words"])
    return read


def _counter(slots: np.ndarray) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, total = np.unpackbits(slots).astype(bool), np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            hashes, _ = word_hashes(batch.column("text"), ALPHANUMERIC)
            total += np.bincount((hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(total))
        found = np.flatnonzero(wanted & (total > 0))
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["slot", "n"])
    return count


def _indexer(slots: np.ndarray) -> Callable:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(slots).astype(bool)
        for batch in batches:
            hashes, bounds = word_hashes(batch.column("text"), ALPHANUMERIC)
            found = np.flatnonzero(wanted[(hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)])
            text = np.searchsorted(bounds, found, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[found].view(np.int64)), batch.column("doc").take(pa.array(text)),
                 pa.array((found - bounds[text]).astype(np.int32))], ["word", "doc", "at"])
    return index


def _confirmer(names: list[str]) -> Callable:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = word_hashes(batch.column("text"), ALPHANUMERIC)
            hits, items = np.zeros(len(batch), np.int64), [[] for _ in range(len(batch))]
            places = batch.column("_places")
            for row in np.flatnonzero(np.asarray(places.is_valid())):
                hits[row], items[row] = _hits(hashes[bounds[row]:bounds[row + 1]], places[int(row)].as_py())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(np.diff(bounds)), pa.array(hits),
                 pa.array(items, pa.list_(pa.string())), batch.column("_near").fill_null(0)],
                [*names, *(field.name for field in _MARKS)])
    return confirm


def _hits(words: np.ndarray, places: list[dict]) -> tuple[int, list[str]]:
    """How many words lie in confirmed phrases, and the items that these are from."""
    covered, items = np.zeros(len(words) + 1, np.int64), set()
    for length in {place["length"] for place in places}:
        here = [p for p in places if p["length"] == length and 0 <= p["start"] <= len(words) - length]
        starts = np.array([p["start"] for p in here], np.int64)
        right = _phrase_hashes(words, starts, length).view(np.int64) == np.array([p["phrase"] for p in here], np.int64)
        np.add.at(covered, starts[right], 1)
        np.add.at(covered, starts[right] + length, -1)
        items.update(item for p, ok in zip(here, right) if ok for item in p["items"])
    return int((np.cumsum(covered) > 0).sum()), sorted(items)
