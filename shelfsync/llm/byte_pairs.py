"""Byte-level BPE: texts to token ids and back, by a merge model made from a rank file.

The model is a sentencepiece BPE model written straight from the vocabulary. Each byte is one
character of its pieces, a piece's score is its negative rank, and texts are not normalised, so
sentencepiece merges the same pairs in the same order as the vocabulary's own tokenizer.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2 as proto

# The split pattern that belongs to the byte-level rank files.
PRE_TOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Pre-tokens whose ids a task keeps; beyond that it starts anew.
KEPT_PRE_TOKENS = 200_000
_AS_CHARACTER = {byte: chr(0x100 + byte) for byte in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file by id: lines of a base64 token and its rank, from 0 without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return [ranks[rank] for rank in range(len(ranks))]


def merge_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model with piece id = rank + 1; piece 0 stands for unknown."""
    model = proto.ModelProto()
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.unk_id, model.trainer_spec.bos_id = 0, -1
    model.trainer_spec.eos_id, model.trainer_spec.pad_id = -1, -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_characters(token), score=-rank, type=proto.ModelProto.SentencePiece.NORMAL)
    return model.SerializeToString()


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``text`` by its token ids, in ``token_ids``; other columns stay as they are.

    Each match of the split pattern is encoded on its own, without special tokens. A null or
    empty text has no ids. An existing column called token_ids is replaced.
    """
    kept = [field for field in docs.schema if field.name not in ("text", "token_ids")]
    schema = StructType([*kept, StructField("token_ids", ArrayType(IntegerType()))])
    model, names = merge_model(read_ranks(ranks_path)), [field.name for field in kept]
    return docs.select(*names, "text").mapInArrow(_encoder(model, names), schema)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for; no ids give no bytes."""
    kept = [field for field in encoded.schema if field.name != "decoded"]
    schema = StructType([*kept, StructField("decoded", BinaryType())])
    names = [field.name for field in kept]
    return encoded.select(*names).mapInArrow(_decoder(read_ranks(ranks_path), names), schema)


def _characters(token: bytes) -> str:
    return token.decode("latin-1").translate(_AS_CHARACTER)


def _encoder(model: bytes, names: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        split, known = regex.compile(PRE_TOKENS).findall, {}  # a pre-token's ids as the bytes of 32-bit numbers
        for batch in batches:
            found = []
            for text in batch.column("text"):
                tokens = split(text.as_py() or "")
                if new := list(set(tokens).difference(known)):
                    if len(known) > KEPT_PRE_TOKENS:
                        known, new = {}, list(set(tokens))
                    ids = pieces.encode([_characters(t.encode()) for t in new], num_threads=1)
                    known.update(zip(new, ((np.array(x, np.int32) - np.int32(1)).tobytes() for x in ids)))
                found.append(b"".join(map(known.__getitem__, tokens)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), _lists(found)], [*names, "token_ids"])
    return run


def _lists(values: list[bytes]) -> pa.Array:
    bounds = np.cumsum([0, *(len(v) // 4 for v in values)]).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(values), np.int32))


def _decoder(tokens: list[bytes], names: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(tokens, pa.large_binary())
        for batch in batches:
            ids = batch.column("token_ids")
            # The tokens of all texts lie one after another, so a text is a slice of their bytes.
            taken = vocabulary.take(ids.flatten())
            _, starts, content = taken.buffers()
            counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
            bounds = np.frombuffer(starts, np.int64, len(taken) + 1)[np.cumsum([0, *counts])]
            texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), content])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), texts.cast(pa.binary())], [*names, "decoded"])
    return run
