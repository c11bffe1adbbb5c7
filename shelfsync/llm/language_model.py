"""LM scoring: every text walks a backoff automaton of all word pairs seen in training.

Each word is a state. A pair of words seen in training is an arc, and each state has a failure arc
to the root, which knows every word by its share of all tokens. The automaton is as large as the
corpus and never in one place: texts are kept in slices of bounded size, a slice asks for the
states and arcs that its own texts can take, and then walks them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.llm.tokens import VISIBLE, mix, word_hashes
from shelfsync.session import materialize

DISCOUNT = 0.75
SLICE_TEXTS, SLICE_BYTES = 8192, 6 << 20  # a slice ends at either; one longer text is a slice of its own
PART_BITS, LEAST_PARTS = 21, 16  # about 2**21 tokens a part
# Pairs are dealt by their first word, but by both if it is more than 2**-17 of all training tokens. At
# most as many words can be, so their failure arcs fit in every task.
COMMON_BITS = 17
_END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text among the word hashes
_SLICES = ("slice long, n_tokens long, doc_id array<long>, held_out array<boolean>, sizes array<long>, tokens binary, "
           "n_words long, words binary, trained binary")
_WORDS_ASKED = "part long, slice long, size long, words binary, times binary"
_WORDS_ANSWERED = "part long, slice long, size long, count binary, state binary, total long, distinct long"
_PAIRS_ASKED = "part long, slice long, size long, first binary, second binary, times binary, count binary"
_PAIRS_ANSWERED = ("part long, slice long, seen binary, failure binary, state array<long>, followers array<long>, "
                   "share array<double>")
_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score each text by a model learnt from the documents for which ``held_out`` is false.

    ``docs`` has doc_id and text. A text's tokens are its words, split at ASCII white space with
    A-Z lower-cased, and one end. A token seen c times among the N training tokens, of which V
    are distinct, has the unigram probability (c + 0.5) / (N + 0.5 (V + 1)). The model gives each
    pair of words seen in training its discounted share of its first word, and backs off to the
    unigrams elsewhere, weighted so that the probabilities after each word sum to one. After a
    word not seen in training the unigrams hold.

    Returns for each row doc_id, held_out, n_tokens, n_known (tokens with c > 0), train_tokens
    (N), base_score and score: the log10 probabilities of the text by unigrams and by the model.
    Null and empty texts are an end alone. Where ``held_out`` is null the row is trained on. With
    no training text every token has probability 1.
    """
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    slices = materialize(docs.mapInArrow(_cut, _SLICES))
    tokens = slices.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    bits = ((tokens >> PART_BITS) + LEAST_PARTS).bit_length()  # parts are a power of two
    words = materialize(slices.select("slice", "words", "trained", "n_words").mapInArrow(_word_asker(bits), _WORDS_ASKED)
                        .groupBy("part").applyInArrow(_count_words, _WORDS_ANSWERED))
    total, distinct = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    scale = float(total + 0.5 * (distinct + 1))

    known = slices.drop("n_tokens", "words", "trained").join(_by_slice(words, "words", "size", "count", "state"), "slice")
    pairs = materialize(known.mapInArrow(_pair_asker(total, bits), _PAIRS_ASKED)
                        .groupBy("part").applyInArrow(_count_pairs(scale), _PAIRS_ANSWERED))
    common = np.array(pairs.select(F.inline(F.arrays_zip("state", "followers", "share"))).groupBy("state").agg(
        _failure(F.sum("followers"), F.sum("share"))).sort("state").collect(), float).reshape(-1, 2)
    walked = known.join(_by_slice(pairs, "arcs", "seen", "failure"), "slice", "left").mapInArrow(
        _walker(total, bits, scale, common), _SCORED)
    return walked.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         "base_score", "score")


def _failure(followers: Column, share: Column) -> Column:
    """What the failure arc of a word weighs, but for the word's own count."""
    return F.log10(DISCOUNT * followers / F.greatest(1 - share, F.lit(1e-12)))


def _by_slice(answers: DataFrame, name: str, *columns: str) -> DataFrame:
    """A row for each slice with what the parts told it, in the order of the parts."""
    return answers.where("slice IS NOT NULL").groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("part", *columns))).alias(name))


def _packed(values: np.ndarray, kind: type) -> bytes:
    return pa.compress(values.astype(kind).tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, size: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, int(size) * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary()}
    kinds |= {f"array<{name}>": pa.list_(kind) for name, kind in kinds.items()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([row[at] for row in rows], kinds[kind]) for at, (_, kind) in enumerate(fields)],
                                      [name for name, _ in fields])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time: a row holds a whole slice."""
    for batch in batches:
        for at in range(len(batch)):
            yield batch.slice(at, 1).to_pylist()[0]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the texts into slices: their tokens, as places in the slice's own sorted word list."""
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy().astype(np.int64))
        start = 0
        while start < len(batch):
            before = sizes[start - 1] if start else 0
            stop = min(max(int(np.searchsorted(sizes, before + SLICE_BYTES)), start + 1), start + SLICE_TEXTS, len(batch))
            texts = batch.slice(start, stop - start)
            hashes, bounds = word_hashes(texts.column("text"), VISIBLE)
            lengths = np.diff(bounds) + 1
            words, places = np.unique(np.insert(hashes, bounds[1:], _END), return_inverse=True)
            learnt = np.repeat(~texts.column("held_out").to_numpy(zero_copy_only=False), lengths)
            yield _batch(_SLICES, [(number, len(places), texts.column("doc_id").to_pylist(), texts.column("held_out").to_pylist(), lengths,
                                    _packed(places, np.uint32), len(words), _packed(words, np.uint64),
                                    _packed(np.bincount(places, learnt, len(words)), np.uint32))])
            number, start = number + 1, stop


def _word_asker(bits: int) -> Callable:
    """Ask the parts for the slices' words. A part has one range of hashes, so answers come in order."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, times = _unpacked(row["words"], row["n_words"], np.uint64), _unpacked(row["trained"], row["n_words"], np.uint32)
            parts, cuts = np.unique(words >> np.uint64(64 - bits), return_index=True)
            yield _batch(_WORDS_ASKED, [(int(part), row["slice"], len(own), _packed(own, np.uint64), _packed(n, np.uint32))
                                        for part, own, n in zip(parts, np.split(words, cuts[1:]), np.split(times, cuts[1:]))])
    return ask


def _gathered(rows: list[dict], name: str, kind: type) -> np.ndarray:
    return np.concatenate([_unpacked(row[name], row["size"], kind) for row in rows])


def _count_words(asked: pa.Table) -> pa.Table:
    """Count a part's words in all slices, and number them: frequent ones get small numbers."""
    rows = asked.to_pylist()
    words, place = np.unique(_gathered(rows, "words", np.uint64), return_inverse=True)
    count = np.bincount(place, _gathered(rows, "times", np.uint32)).astype(np.int64)
    rank = np.empty_like(count)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
    part, cuts = rows[0]["part"], np.cumsum([row["size"] for row in rows])[:-1]
    answers = [(part, row["slice"], row["size"], _packed(count[own], np.int64), _packed(rank[own], np.uint32), None, None)
               for row, own in zip(rows, np.split(place, cuts))]
    answers.append((part, None, None, None, None, int(count.sum()), int((count > 0).sum())))
    return pa.Table.from_batches([_batch(_WORDS_ANSWERED, answers)])


class _Slice:
    """A slice's tokens, and its distinct pairs in the order in which they are asked for."""

    def __init__(self, row: dict, total: int, bits: int) -> None:
        self.sizes = np.array(row["sizes"])
        self.count = _gathered(row["words"], "count", np.int64)
        part = np.repeat([word["part"] for word in row["words"]], [word["size"] for word in row["words"]])
        state = (_gathered(row["words"], "state", np.uint32).astype(np.int64) << bits) + part
        self.tokens = _unpacked(row["tokens"], self.sizes.sum(), np.uint32).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        # In the order of their states, pairs compress well.
        order = np.argsort(state)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        inner = np.ones(len(self.tokens), bool)
        inner[self.starts] = False  # a text's first word follows none
        self.inner = np.flatnonzero(inner)
        keys = place[self.tokens[self.inner - 1]] * len(order) + place[self.tokens[self.inner]]
        pairs, self.pair_of = np.unique(keys, return_inverse=True)
        self.first, self.second = order[pairs // len(order)], order[pairs % len(order)]
        self.states = state[self.first], state[self.second]
        self.common = self.count[self.first] << COMMON_BITS > total
        by_pair = np.where(self.common, self.states[1] + 1, 0).astype(np.uint64)
        part = (mix(self.states[0].astype(np.uint64) + mix(by_pair)) >> np.uint64(64 - bits)).astype(np.int64)
        asked = np.argsort(part, kind="stable")
        self.parts, cuts = np.unique(part[asked], return_index=True)
        self.asked = np.split(asked, cuts[1:]) if len(asked) else []


def _pair_asker(total: int, bits: int) -> Callable:
    """Ask the parts for the slices' pairs, and tell how often each stands in training texts."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = _Slice(row, total, bits)
            learnt = np.repeat(~np.array(row["held_out"], bool), own.sizes)[own.inner]
            times, first = np.bincount(own.pair_of, learnt, len(own.first)), own.states[0] * 2 + own.common
            yield _batch(_PAIRS_ASKED, [
                (part, row["slice"], len(at), _packed(np.diff(first[at], prepend=0), np.int64), _packed(own.states[1][at], np.int64),
                 _packed(times[at], np.uint32), _packed(own.count[own.second[at]], np.int64)) for part, at in zip(own.parts.tolist(), own.asked)])
    return ask


def _count_pairs(scale: float) -> Callable:
    """Count a part's pairs in all slices, and tell each slice how often its own were seen.

    Where a pair was not, the slice gets the failure arc of its first word. A common word's pairs lie
    in many parts, so what its arcs hold is only listed. A slice names a pair once, so a part
    grows with its distinct pairs, not with their tokens.
    """
    def count_all(asked: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        first = np.concatenate([np.cumsum(_unpacked(row["first"], row["size"], np.int64)) for row in rows])
        second, count = _gathered(rows, "second", np.int64), _gathered(rows, "count", np.int64)
        _, place, pair = np.unique(mix(mix(first.view(np.uint64)) + second.view(np.uint64)), return_index=True, return_inverse=True)
        seen = np.bincount(pair, _gathered(rows, "times", np.uint32)).astype(np.int64)
        states, of_state = np.unique(first, return_inverse=True)
        arcs = place[seen > 0]
        followers = np.bincount(of_state[arcs], minlength=len(states))
        share = np.bincount(of_state[arcs], (count[arcs] + 0.5) / scale, len(states))
        failure = np.log10(np.maximum(DISCOUNT * followers, 1e-300) / np.maximum(1 - share, 1e-12))
        taken = np.where((seen[pair] > 0) | (followers[of_state] == 0), 0, failure[of_state])
        cuts = np.cumsum([row["size"] for row in rows])[:-1]
        answers = [(row["part"], row["slice"], _packed(own, np.uint32), _packed(failed, np.float32), None, None, None)
                   for row, own, failed in zip(rows, np.split(seen[pair], cuts), np.split(taken, cuts))]
        common = (states & 1) == 1
        answers.append((rows[0]["part"], None, None, None, states[common] >> 1, followers[common], share[common]))
        return pa.Table.from_batches([_batch(_PAIRS_ANSWERED, answers)])
    return count_all


def _walker(total: int, bits: int, scale: float, common: np.ndarray) -> Callable:
    def walk_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = _Slice(row, total, bits)
            seen, failure = np.zeros(len(own.first)), np.zeros(len(own.first))
            for at, arcs in zip(own.asked, row["arcs"] or []):
                seen[at], failure[at] = _unpacked(arcs["seen"], len(at), np.uint32), _unpacked(arcs["failure"], len(at), np.float32)
            failure[own.common] = common[np.searchsorted(common[:, 0], own.states[0][own.common]), 1]
            leaves = np.log10(np.maximum(own.count, 1))[own.first]
            unigram = np.log10((own.count + 0.5) / scale)
            arcs, failures = np.full(len(own.tokens), np.nan), np.zeros(len(own.tokens))
            arcs[own.inner] = np.where(seen > 0, np.log10(np.maximum(seen - DISCOUNT, 0.25)) - leaves, np.nan)[own.pair_of]
            failures[own.inner] = (failure - leaves)[own.pair_of]
            roots = unigram[own.tokens]
            yield _batch(_SCORED, list(zip(
                row["doc_id"], row["held_out"], own.sizes.tolist(), np.add.reduceat((own.count > 0)[own.tokens].astype(np.int64), own.starts).tolist(),
                np.add.reduceat(roots, own.starts).tolist(), _walk(own.sizes.tolist(), arcs, failures, roots))))
    return walk_all


def _walk(sizes: list[int], arcs: np.ndarray, failures: np.ndarray, roots: np.ndarray) -> list[float]:
    """Walk each text from left to right, a token a step, and add up the weights of the arcs taken.

    For each token there is the arc to it from the state before, NaN if that state has none, the
    failure arc of that state, which leads to the root, and the root's own arc to the token.
    """
    scores, start = [], 0
    for size in sizes:
        score, steps = 0.0, slice(start, start + size)
        for arc, failure, root in zip(arcs[steps].tolist(), failures[steps].tolist(), roots[steps].tolist()):
            score += arc if arc == arc else failure + root
        scores.append(score)
        start += size
    return scores
