"""Toxicity: a word classifier whose score may not depend on which group a text mentions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfsync.llm.tokens import ALPHANUMERIC, word_hashes
from shelfsync.session import materialize

# Terms that name a group of people; those of one line can take each other's place in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "transgender"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("gay", "lesbian", "bisexual", "straight", "heterosexual"),
    ("immigrants", "refugees", "foreigners", "natives", "citizens"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)


def score_toxicity(docs: DataFrame, labels: DataFrame, terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
                   max_rows: int = 20_000, max_words: int = 400, penalty: float = 10.0) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to each document.

    ``docs`` has doc_id, text and any other columns; ``labels`` has doc_id and toxic (0 or 1) of
    the documents to learn from. Only a text's words (runs of ASCII letters and digits and
    characters beyond ASCII, A-Z lower-cased) count, each once.

    The classifier is a logistic regression on the presence of the ``max_words`` words that
    differ most between the classes, fitted on ``max_rows`` labelled documents, those with the
    smallest hash of their id. For every training text with an identity term a copy is made in
    which another term of the same kind stands, and the squared change of the score's logit,
    times ``penalty``, is part of the loss.

    Null labels and ids teach nothing; an id labelled twice takes the larger label. A null or
    empty text scores as one without known words. With no labels of either class every score is
    0. An existing column called score is replaced.
    """
    names = [c for c in docs.columns if c != "score"]
    sample = (labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    seen = materialize(texts.select("toxic", "text").mapInArrow(_reader, "toxic int, words array<long>"))
    words, weights = _fit(seen, terms, max_words, penalty)
    kept = [field for field in docs.schema if field.name != "score"]
    return docs.select(*names).mapInArrow(_scorer(words, weights, names), StructType([*kept, StructField("score", DoubleType())]))


def _fit(seen: DataFrame, terms: Sequence[Sequence[str]], max_words: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the chosen words, and their weights behind that of the constant."""
    rows = dict(seen.groupBy("toxic").count().collect())
    toxic, clean = rows.get(1, 0), rows.get(0, 0)
    if not toxic or not clean:
        return np.empty(0, np.int64), np.array([-np.inf if clean or not toxic else np.inf])
    told = (seen.select("toxic", F.explode("words").alias("word")).groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")))
    share, other = F.col("toxic") / toxic, (F.col("n") - F.col("toxic")) / clean
    differ = F.abs(share - other) / F.sqrt(share + other)
    chosen = [row[0] for row in told.where("n >= 5").orderBy(differ.desc(), "word").limit(max_words).select("word").collect()]
    groups = [[_hash(term) for term in group] for group in terms]
    words = np.unique(np.array([*chosen, *(word for group in groups for word in group)], np.int64))
    pairs = seen.select("toxic", F.array_intersect("words", F.lit(words.tolist())).alias("words")).collect()
    present = np.zeros((len(pairs), len(words) + 1), np.float32)
    present[:, 0] = 1
    for row, (_, found) in zip(present, pairs):
        row[1 + np.searchsorted(words, found)] = 1
    return words, _solve(present, np.array([p[0] for p in pairs], np.float32), _swaps(present, words, groups), penalty)


def _swaps(present: np.ndarray, words: np.ndarray, groups: list[list[int]]) -> np.ndarray:
    """What changes in each row with an identity term when the next term of its kind replaces it."""
    changes = []
    for group in groups:
        at = 1 + np.searchsorted(words, group)
        for old, new in zip(at, np.roll(at, -1)):
            rows = present[(present[:, old] > 0) & (present[:, new] == 0)]
            change = np.zeros((len(rows), present.shape[1]), np.float32)
            change[:, old], change[:, new] = -1, 1
            changes.append(change)
    return np.concatenate(changes) if changes else np.zeros((0, present.shape[1]), np.float32)


def _solve(present: np.ndarray, toxic: np.ndarray, changes: np.ndarray, penalty: float) -> np.ndarray:
    """Newton steps for the logistic loss, a small ridge and the penalty on the swapped copies.

    Both classes weigh the same, however rare toxic texts are.
    """
    fixed = (changes.T @ changes).astype(np.float64) * penalty + np.eye(present.shape[1]) * 0.1
    share = toxic.mean()
    heed = np.where(toxic > 0, 0.5 / share, 0.5 / (1 - share))
    weights = np.zeros(present.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(present @ weights, -30, 30)))
        slope = present.T @ (heed * (chance - toxic)) + fixed @ weights
        bend = present.T @ (present * (heed * chance * (1 - chance))[:, None].astype(np.float32)) + fixed
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _hash(word: str) -> int:
    return int(word_hashes(pa.array([word]), ALPHANUMERIC)[0].view(np.int64)[0])


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, bounds = word_hashes(batch.column("text"), ALPHANUMERIC)
        words = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic").cast(pa.int32()), pa.array(words, pa.list_(pa.int64()))], ["toxic", "words"])


def _scorer(words: np.ndarray, weights: np.ndarray, names: list[str]) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = word_hashes(batch.column("text"), ALPHANUMERIC)
            logits = np.full(len(batch), weights[0])
            if len(words):
                at = np.minimum(np.searchsorted(words, hashes.view(np.int64)), len(words) - 1)
                found = np.flatnonzero(words[at] == hashes.view(np.int64))
                text = np.searchsorted(bounds, found, side="right") - 1
                once = np.unique(text * len(words) + at[found])
                np.add.at(logits, once // len(words), weights[1 + once % len(words)])
            scores = 1 / (1 + np.exp(-np.clip(logits, -700, 700)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(scores)], [*names, "score"])
    return score
