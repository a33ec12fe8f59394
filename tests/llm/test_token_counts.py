"""Token counts against the tokenizer library that reads the same file."""

import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lendlake.llm import token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter():
    with open(FILE, encoding="utf-8") as f:
        return token_counts.TokenCounter(f.read())


def library_counts(texts):
    return [len(e.ids) for e in Tokenizer.from_file(FILE).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(counter):
    pick = random.Random(7)
    signs = "'''stmdrvlestx   \n\t  !.1é²ñ中文🙂́ᲉAb"
    texts = ["".join(pick.choices(signs, k=pick.randrange(40))) for _ in range(5000)]
    texts += ["".join(pick.choices("abcdefghij0123456789+/", k=pick.randrange(1, 90))) for _ in range(500)]
    texts += [None, "", " ", "  \n", "'ll've", "x<|endoftext|>y <|endoftext|><|endoftext|> ", "<|endof", "text|>", "\x00\x1c\x85"]
    size, tokens = counter.count(pa.array(texts))
    assert tokens.tolist() == library_counts(texts)
    assert size.tolist() == [len((t or "").encode()) for t in texts]


def test_long_texts_and_lost_states(counter, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(token_counts, "MOST_STATES", 500)
    pick = random.Random(8)
    prose = " ".join("".join(pick.choices("aeiou'stnr", k=pick.randrange(1, 9))) for _ in range(4000))
    texts = [prose, "a" * 30000, "  " * 4000 + "x", "<|endoftext|>" * 300, "", prose.replace(" ", "\n"), "é" * 3000]
    assert counter.count(pa.array(texts))[1].tolist() == library_counts(texts)


def test_maps_of_chunks_give_the_same_starts_as_one_reading():
    pick = random.Random(9)
    kinds = [pick.randrange(11) for _ in range(5000)] + [token_counts.END]
    state, starts = token_counts.FRESH, []
    for kind in kinds:
        state, here, before = token_counts.split_step(state, kind)
        if before:
            starts[-1] = True
        starts.append(here)
    assert token_counts.part_starts(np.array(kinds, np.uint8)).tolist() == starts


def test_count_tokens(spark):
    rows = [(1, "Hello world", "a", 5), (1, "again", "a", 5), (None, "x", "b", 1), (2, None, None, None), (3, "word " * 600, "c", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, n_bytes int")
    got = [tuple(r) for r in token_counts.count_tokens(docs, FILE).collect()]
    want = library_counts([r[1] for r in rows])
    assert got == [(r[0], len(r[1] or ""), n, n > 512) for r, n in zip(rows, want)]
    assert token_counts.count_tokens(docs.limit(0), FILE).collect() == []


def test_other_kinds_of_tokenizers_are_refused():
    with open(FILE, encoding="utf-8") as f:
        parsed = json.load(f)
    with pytest.raises(ValueError):
        token_counts.TokenCounter(json.dumps(parsed | {"normalizer": {"type": "Lowercase"}}))
