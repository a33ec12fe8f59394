"""Packing of tokenized documents into training sequences of one length.

Documents longer than a sequence are first cut into full ones. What is left is
placed longest first, each piece in the open sequence with the least room that
still takes it; a tree over the possible amounts of room finds that sequence.
Pieces are dealt out by hash into groups of some thousands, and each is packed by
itself, so any number of tasks can share the work.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.words import slices
from lendlake.sources.tables import stored, table_path

GROUP_PIECES = 8192
#: Where byte-level vocabularies of this kind split a text before pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    """The byte-pair encoding of a rank file; kept for the worker's later tasks."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _pieces(ranks, length: int, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoding(ranks.value).encode_ordinary, np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            row, start, size, crc, total, ids = [], [], [], [], [], []
            for r, text in enumerate(batch["text"].to_pylist()):
                coded = np.array(encode(text or ""), "<u4").tobytes() + end
                for at in range(0, len(coded), 4 * length):
                    part = coded[at:at + 4 * length]
                    row.append(r)
                    start.append(at // 4)
                    size.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    total.append(len(coded) // 4)
                    ids.append(part if keep_ids else None)
            columns = [batch["doc_id"].take(pa.array(row)), *(pa.array(x, pa.int64()) for x in (start, size, crc, total))]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if keep_ids:
                columns, names = [*columns, pa.array(ids, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def best_fit(lengths: list[int], room: int) -> tuple[list[int], list[int]]:
    """The sequence and offset of each piece; ``lengths`` must not rise."""
    leaves = 1 << room.bit_length()
    tree = [0] * (2 * leaves)
    open_: list[list[int]] = [[] for _ in range(leaves)]
    used, sequence, offset = [], [], []

    def change(at: int, by: int) -> None:
        at += leaves
        while at:
            tree[at] += by
            at >>= 1

    for n in lengths:
        at = n + leaves
        if not tree[at]:
            while at > 1 and (at & 1 or not tree[at + 1]):
                at >>= 1
            at += at > 1
        if at > 1:
            while at < leaves:
                at = 2 * at if tree[2 * at] else 2 * at + 1
            left = at - leaves
            s = open_[left].pop()
            change(left, -1)
        else:
            left, s = room, len(used)
            used.append(0)
        sequence.append(s)
        offset.append(used[s])
        used[s] += n
        if left > n:
            open_[left - n].append(s)
            change(left - n, 1)
    return sequence, offset


def pack(docs: DataFrame, rank_file: str, length: int = 2048, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Pieces of documents with their places in sequences of at most ``length`` ids.

    Returns (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset), and
    the ids themselves as little-endian 32-bit bytes with ``keep_ids``. Every text is
    encoded whole by the vocabulary in ``rank_file`` (a base64 token and its id on each
    line), strings of special tokens as ordinary text, followed by ``end_id``; a null text counts
    as empty and gives that id alone. Rows that repeat a document are packed again.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(rank_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * keep_ids
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_pieces(ranks, length, end_id, keep_ids), schema),
                    "pieces")
    groups = max(1, pieces.count() // GROUP_PIECES)

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        sequence, offset = best_fit(rows["length"].tolist(), length)
        ids = (rows["group"].to_numpy() << 32) + np.array(sequence, np.int64)
        return rows.drop(columns="group").assign(sequence_id=ids, offset=offset)

    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).alias("group")
    return pieces.select("*", group).groupBy("group").applyInPandas(place, schema + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2,048 tokens."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
