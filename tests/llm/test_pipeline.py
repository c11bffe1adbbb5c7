"""The corpus pipeline on a small folder whose survivors are known. All texts are made up for the test."""

from __future__ import annotations

import os
import random

import tiktoken

import corpus_pipeline
from shelfsync.llm import byte_pairs
from shelfsync.llm.quality import COMMON_WORDS

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def english(seed, count=120):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(COMMON_WORDS["en"]) if chosen.random() < 0.4 else "".join(
        chosen.choices("abcdefghij", k=5)) for _ in range(count)) + "."


def test_each_stage_drops_its_own_documents(spark, tmp_path):
    texts = {at: english(at) for at in range(30)}
    expected = dict(texts)
    for at in range(12):  # a line that many documents share
        texts[at] += "\nAll rights reserved."
    texts[40], texts[41] = texts[20], texts[21] + " indeed"  # an exact and a near copy
    item = english("item", 30)
    texts[50] = f"{english(50)} {item} {english(51)}"
    texts[60], texts[61], texts[62] = "too short", None, "again and again " * 60
    docs = [(at, text, "en", "web", len(text or "")) for at, text in texts.items()]
    folder = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    own = tiktoken.Encoding("own", pat_str=byte_pairs.PRE_TOKENS, special_tokens={},
                            mergeable_ranks={token: at for at, token in enumerate(byte_pairs.read_ranks(RANKS))})
    got = {r.doc_id: own.decode(r.token_ids) for r in corpus_pipeline.run(spark, folder).collect()}
    assert got == expected
