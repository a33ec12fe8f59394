"""The last stage of the corpus pipeline hands on what a model is trained on."""

import os
from collections import defaultdict

import numpy as np

import corpus_pipeline


def test_packed_corpus_holds_the_token_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {1: "A short text.", 2: "many words " * 3000, 3: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = defaultdict(dict)
    for r in corpus_pipeline.STAGES[-1][1](spark, docs, "").collect():
        pieces[r["doc_id"]][r["start"]] = bytes(r["ids"])
    for k, text in texts.items():
        ids = np.frombuffer(b"".join(v for _, v in sorted(pieces[k].items())), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [1]
