"""MinHash near-dedup: documents that share most of their word shingles form groups."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.components import components
from shelfsync.llm.joins import blocked_filter, spread_join, with_possible, without_ids
from shelfsync.llm.tokens import VISIBLE, mix, word_hashes
from shelfsync.session import materialize

# 32 bands of 4 minima: of the pairs that share 80 % of their shingles, about one in 20 million
# agrees in no band.
BANDS, BAND_ROWS = 32, 4
_DRAWN = np.random.default_rng(2024).integers(1, 1 << 63, (2, BANDS * BAND_ROWS), np.uint64)
_FACTORS, _ADDED = _DRAWN[0] * np.uint64(2) + np.uint64(1), _DRAWN[1]
# Members of a bucket that one task compares with each other, or with as many others.
BLOCK_DOCS = 2048
_SHINGLE_BYTES = 6


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by sharing at least ``percent`` % of their shingles.

    ``docs`` has doc_id and text. A text's set holds its distinct runs of ``shingle_words``
    words, words being split at ASCII white space and A-Z lower-cased; a shorter text is one
    shingle. Two texts are linked if their sets' intersection has at least ``percent`` % of
    their union's size, and a group is all that links reach.

    Returns for each row doc_id, n_shingles, component_id (the group's smallest doc_id) and kept
    (doc_id is component_id). Null, empty and blank texts have no shingles and are linked with
    nothing. Null ids come last: they name a group only if all its ids are null.

    Equal sets are one node. Nodes that agree in a band of minima meet in a bucket; there the
    signatures pick the pairs worth an exact comparison of whole sets, and pairs already joined by
    verified links are skipped. The members of a large bucket are first compared with one of them,
    and only those not linked to it with all others, in blocks of bounded size. So a bucket gives
    fewer links than it has members, and no link between groups is lost but by the bands' own chance.
    """
    return _grouped(docs, shingle_words, percent).drop("_row")


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The groups, with a hash of each row's id and text."""
    docs = docs.select("doc_id", "text")
    sketches = materialize(docs.withColumn("_row", F.xxhash64("doc_id", "text")).mapInArrow(
        _sketcher(shingle_words), "_row long, doc_id long, n_shingles long, node long, bands array<long>"))
    classes = materialize(sketches.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.max("n_shingles").alias("size"),
        F.first("bands").alias("bands")))
    links = _verified_links(docs, classes, shingle_words, percent)
    rooted = (classes.select("node", "first_id", "copies").join(components(links), "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("nodes"))
    of_node = materialize(spread_join(rooted, materialize(named), ["root"], "nodes", ["node"])
                          .select("node", "component_id", "copies"))
    told = spread_join(sketches.where("node IS NOT NULL").drop("bands"), of_node, ["node"], "copies", ["doc_id"])
    alone = sketches.where("node IS NULL").withColumn("component_id", F.col("doc_id"))
    columns = ["_row", "doc_id", "n_shingles", "component_id"]
    return (told.select(*columns).union(alone.select(*columns))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest id of each group, with all its columns.

    Rows that repeat both id and text stay once. Rows without an id stay. Of different texts with
    the same id, each is judged by its own group.
    """
    groups = materialize(_grouped(docs, shingle_words, percent))
    repeated = groups.where("kept").groupBy("_row").count().where("count > 1")
    return without_ids(docs.withColumn("_row", F.xxhash64("doc_id", "text")),
                       groups.where("NOT kept AND doc_id IS NOT NULL").select("_row").distinct(),
                       repeated.select("_row"), "_row").drop("_row")


def _verified_links(docs: DataFrame, classes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes that connect all nodes of a group."""
    banded = classes.select("node", "size", F.posexplode("bands").alias("band", "key"))
    buckets = banded.groupBy("band", "key").agg(
        F.count("*").alias("members"), F.sum("size").alias("sizes"),
        F.bit_xor(F.xxhash64("node")).alias("who")).where("members > 1")
    # Close copies meet in many bands; of buckets with the same members the first one will do.
    buckets = materialize(buckets.groupBy("who", "members", "sizes").agg(F.min(F.struct("band", "key")).alias("b"))
                          .select("b.band", "b.key", "members"))
    met = spread_join(banded, buckets.withColumn("large", F.col("members") > BLOCK_DOCS), ["band", "key"], "members", ["node"])
    met = materialize(met.select("node", "band", "key", "large"))
    small = met.where("NOT large").select("node", "band", "key", *(F.lit(0).alias(name) for name in ("block", "low", "high")))
    if met.where("large").isEmpty():
        return _compared(docs, classes, small, ["band", "key", "low", "high"], shingle_words, _linker(percent))
    stars = materialize(_stars(met.where("large")))
    near = materialize(_compared(docs, classes, stars, ["band", "key", "part"], shingle_words, _star_linker(percent)))
    crossed = _crossed(met.where("large"), stars, near)
    links = _compared(docs, classes, small.unionByName(crossed), ["band", "key", "low", "high"], shingle_words, _linker(percent))
    return near.union(links)


def _compared(docs: DataFrame, classes: DataFrame, met: DataFrame, group: list[str], shingle_words: int, link: Callable) -> DataFrame:
    """The links (a, b) that ``link`` finds in each group of nodes, given with their whole sets."""
    met = materialize(met)
    needed = materialize(met.select("node").distinct().join(classes.select("node", "first_id"), "node"))
    read = with_possible(docs, F.xxhash64("doc_id"), blocked_filter(needed, F.xxhash64("first_id")), "_possible")
    sets = (read.where("_possible").select("doc_id", "text")
            .mapInArrow(_set_reader(shingle_words), "node long, shingles binary")
            .join(needed.select("node"), "node", "left_semi").dropDuplicates(["node"]))
    return met.join(sets, "node").groupBy(*group).applyInArrow(link, "a long, b long")


def _stars(large: DataFrame) -> DataFrame:
    """The members of large buckets in parts of about BLOCK_DOCS, each with the bucket's smallest node as hub."""
    hubs = large.groupBy("band", "key").agg(F.min("node").alias("hub"), F.count("*").alias("members"))
    hubs = materialize(hubs.withColumn("parts", F.ceil(F.col("members") / BLOCK_DOCS).cast("int")))
    dealt = spread_join(large.select("node", "band", "key"), hubs, ["band", "key"], "members", ["node"])
    parts = hubs.select(F.col("hub").alias("node"), "band", "key", "hub", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return dealt.where("node != hub").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int")).unionByName(parts)


def _crossed(large: DataFrame, stars: DataFrame, near: DataFrame) -> DataFrame:
    """Blocks in which the members not linked to their bucket's hub meet all members.

    A row is copied once for each block of loose members, and a loose one once for each block of
    members: where most are linked to the hub, rows grow in proportion to the bucket.
    """
    members = stars.where("node != hub")
    loose = materialize(members.join(near.select(F.col("a").alias("hub"), F.col("b").alias("node")), ["hub", "node"], "left_anti"))
    sizes = loose.groupBy("band", "key").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("loose_parts"), F.first("parts").alias("parts"))
    sizes = materialize(sizes.withColumn("weight", F.col("parts").cast("long")))

    def blocks(rows: DataFrame, own: str, others: str, sign: int) -> DataFrame:
        """Rows in their own block, copied to all blocks of the other side; a side's blocks have one sign."""
        dealt = spread_join(rows.select("node", "band", "key"), sizes, ["band", "key"], "weight", ["node"])
        dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), own).cast("int") + 1).withColumn(
            "other", F.explode(F.sequence(F.lit(1), F.col(others))))
        low, high = ("own", "other") if sign < 0 else ("other", "own")
        return dealt.select("node", "band", "key", (F.col("own") * sign).alias("block"), (-F.col(low)).alias("low"), F.col(high).alias("high"))

    return blocks(loose, "loose_parts", "parts", -1).unionByName(blocks(large, "parts", "loose_parts", 1))


def _shingles(words: np.ndarray, shingle_words: int) -> np.ndarray:
    """The distinct shingles of a text's words, as sorted 64-bit hashes."""
    length = min(shingle_words, len(words))
    if not length:
        return words
    hashes = np.full(len(words) - length + 1, length, np.uint64)
    for at in range(length):
        hashes = mix(hashes + words[at:len(words) - length + at + 1])
    return np.unique(hashes)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the shingles."""
    minima = np.full(len(_FACTORS), ~np.uint64(0), np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(minima, (shingles[at:at + 2048, None] * _FACTORS + _ADDED).min(0), out=minima)
    return (minima >> np.uint64(32)).astype(np.uint32)


def _texts(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        hashes, bounds = word_hashes(batch.column("text"), VISIBLE)
        yield batch, [_shingles(hashes[a:b], shingle_words) for a, b in zip(bounds, bounds[1:])]


def _node(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketcher(shingle_words: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _texts(batches, shingle_words):
            bands = []
            for shingles in sets:
                rows = _signature(shingles >> np.uint64(16)).astype(np.uint64).reshape(BANDS, BAND_ROWS)
                key = rows[:, 0]
                for at in range(1, BAND_ROWS):
                    key = mix(key) + rows[:, at]
                bands.append(mix(key).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), batch.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], ["_row", "doc_id", "n_shingles", "node", "bands"])
    return sketch


def _set_reader(shingle_words: int) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _texts(batches, shingle_words):
            sets = [s for s in sets if len(s)]
            packed = [(s >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :_SHINGLE_BYTES].tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_node(s) for s in sets], pa.int64()), pa.array(packed, pa.binary())], ["node", "shingles"])
    return read


def _unpacked(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // _SHINGLE_BYTES, 8), np.uint8)
    wide[:, :_SHINGLE_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, _SHINGLE_BYTES)
    return wide.view(np.uint64).ravel()


def _shared(few: np.ndarray, many: np.ndarray) -> int:
    if len(few) > len(many):
        few, many = many, few
    at = np.minimum(np.searchsorted(many, few), len(many) - 1)
    return int((many[at] == few).sum())


def _star_linker(percent: int) -> Callable:
    def link(members: pa.Table) -> pa.Table:
        nodes, hub = members.column("node").to_numpy(), members.column("hub")[0].as_py()
        sets = members.column("shingles")
        own = _unpacked(sets[int(np.flatnonzero(nodes == hub)[0])].as_py())

        def near(other: np.ndarray) -> bool:
            both = _shared(own, other)
            return 100 * both >= percent * (len(own) + len(other) - both)
        found = [node for node, packed in zip(nodes, sets) if node != hub and near(_unpacked(packed.as_py()))]
        return pa.table({"a": pa.array([hub] * len(found), pa.int64()), "b": pa.array(found, pa.int64())})
    return link


def _linker(percent: int) -> Callable:
    share = percent / 100
    # Five standard deviations below the threshold a signature's estimate rules a pair out.
    least = len(_FACTORS) * share - 5 * (len(_FACTORS) * share * (1 - share)) ** 0.5

    def link(members: pa.Table) -> pa.Table:
        nodes = members.column("node").to_numpy()
        band, low, high = (members.column(name)[0].as_py() for name in ("band", "low", "high"))
        blocks = members.column("block").to_numpy()
        sets = [_unpacked(x.as_py()) for x in members.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        signatures = np.stack([_signature(s) for s in sets])
        joined = np.arange(len(nodes))  # the local group of each member, as verified so far
        found = []
        for i in range(len(nodes) - 1):
            rest = slice(i + 1, None)
            agree = signatures[rest] == signatures[i]
            score = agree.sum(1)
            small, large = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
            open_ = (score >= least) & (100 * small >= percent * large) & (joined[rest] != joined[i])
            if low != high:
                open_ &= blocks[rest] != blocks[i]
            at = np.flatnonzero(open_)
            # Pairs that agree in an earlier band are compared in that band's bucket.
            earlier = agree[at, :band * BAND_ROWS].reshape(len(at), band, BAND_ROWS).all(2).any(1)
            at = at[~earlier]
            for j in at[np.argsort(-score[at], kind="stable")] + i + 1:
                if joined[j] == joined[i]:
                    continue
                both = _shared(sets[i], sets[j])
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    found.append((nodes[i], nodes[j]))
                    joined[joined == joined[j]] = joined[i]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return link
