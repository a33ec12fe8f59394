"""Removal of word passages that occur more than once in a corpus.

A passage counts from ``min_words`` consecutive words on. Windows are found level
by level: about a quarter of that length, then twice as long, then the full
length, and only windows repeated at one length are extended to the next. The
first level needs one short window per full one, chosen by its contents alone
(the one with the smallest hash), so equal full windows choose equal short ones
and few positions leave the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.words import IS_SPACE, Words, slices, smallest_in_windows, window_hashes
from lendlake.sources.tables import stored, table_path

_PLACE_BITS = np.uint64(28)


class _Windows:
    """The full windows of a slice and the shorter windows chosen inside each."""

    def __init__(self, batch: pa.RecordBatch, min_words: int):
        self.words = Words(batch["text"])
        offsets, hashes = self.words.offsets, self.words.hashes
        self.short, self.long = _levels(min_words)
        per_row = np.diff(offsets)
        self.row = np.repeat(np.arange(len(per_row)), np.maximum(per_row - min_words + 1, 0))
        count = len(self.row)
        within = np.arange(count) - np.searchsorted(self.row, self.row)
        self.start = offsets[:-1][self.row] + within
        if not count:
            self.anchor = self.twice = self.start
            return
        self.short_hash = window_hashes(hashes, self.short)
        place = np.arange(len(self.short_hash), dtype=np.uint64)
        keys = (self.short_hash >> _PLACE_BITS << _PLACE_BITS) | place
        least = smallest_in_windows(keys, min_words - self.short + 1)[self.start]
        self.anchor = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        fits = self.anchor + self.long <= self.start + min_words
        self.twice = np.where(fits, self.anchor, self.anchor + self.short - self.long)


def _levels(min_words: int) -> tuple[int, int]:
    long = -(-min_words // 2)
    return -(-long // 2), long


def _batch(doc_ids: pa.Array, row: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([doc_ids.take(pa.array(row)), *map(pa.array, columns.values())],
                                      ["doc_id", *columns])


def _short_windows(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = _Windows(batch, min_words)
            if not len(w.row):
                continue
            chosen, first = np.unique(w.twice * 2 + (w.twice == w.anchor), return_index=True)
            row, at = w.row[first], chosen // 2
            anchor = w.anchor[first]
            new = np.zeros(len(anchor), np.int32)
            new[np.unique(anchor, return_index=True)[1]] = 1
            yield _batch(batch["doc_id"], row, hash=w.short_hash[anchor].view(np.int64), new=new,
                         twice_hash=window_hashes(w.words.hashes, w.long)[at].view(np.int64),
                         place=(at - w.words.offsets[row]).astype(np.int32))

    return run


def _full_windows(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = _Windows(batch, min_words)
            places = batch["places"]
            owner = np.repeat(np.arange(batch.num_rows), np.diff(places.offsets.to_numpy()))
            repeated = np.zeros(len(w.words.hashes) + 1, dtype=bool)
            repeated[places.flatten().to_numpy() + w.words.offsets[owner]] = True
            open_ = repeated[w.twice]
            row, start = w.row[open_], w.start[open_]
            if len(row):
                yield _batch(batch["doc_id"], row, hash=window_hashes(w.words.hashes, min_words)[start].view(np.int64),
                             place=(start - w.words.offsets[row]).astype(np.int32))

    return run


def _cut(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = Words(batch["text"])
            places = batch["places"]
            owner = np.repeat(np.arange(batch.num_rows), np.diff(places.offsets.to_numpy()))
            begins = places.flatten().to_numpy() + w.offsets[owner]
            edge = np.bincount(begins, minlength=len(w.hashes) + min_words + 1).astype(np.int64)
            edge[min_words:] -= edge[:-min_words].copy()
            kept = np.cumsum(edge)[:len(w.hashes)] == 0
            before = np.concatenate([[0], np.cumsum(kept)])
            n_words, n_kept = np.diff(w.offsets), np.diff(before[w.offsets])
            word_row = np.repeat(np.arange(batch.num_rows), n_words)[kept]
            more = np.append(word_row[1:] == word_row[:-1], False) if len(word_row) else np.zeros(0, bool)
            marks = np.zeros(len(w.raw) + 2, np.int8)
            np.add.at(marks, w.starts[kept], 1)
            np.subtract.at(marks, w.ends[kept] + more, 1)
            taken = np.cumsum(marks, dtype=np.int8)[:len(w.raw)] > 0
            text = np.where(IS_SPACE[w.raw], np.uint8(32), w.raw)[taken]
            rows = np.concatenate([[0], np.cumsum(taken)])[w.row_bytes].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words), pa.array(n_words - n_kept),
                 pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(rows), pa.py_buffer(text))],
                ["doc_id", "n_words", "n_removed", "text"])

    return run


def _repeated(windows: DataFrame, key: str, places, total: int | None = None) -> DataFrame:
    """The windows whose hash occurs at two places or more, ``places`` being summed.

    A hash with more than one task's share of ``total`` windows (by default all
    these) is dealt over as many tasks as it has shares. There are about as many such
    hashes as tasks at most, so every task can be told of them.
    """
    tasks = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    often = windows.groupBy(key).agg(F.sum(places).alias("n")).where("n > 1")
    if total is None:
        often = stored(often, "repeated-windows")
        total = often.agg(F.sum("n")).first()[0] or 1
    often = often.select(key, F.ceil(F.col("n") * tasks / total).alias("shares"))
    part = F.pmod(F.xxhash64("doc_id", "place"), F.coalesce("shares", F.lit(1)))
    dealt = windows.join(F.broadcast(often.where("shares > 1")), key, "left").withColumn("part", part).drop("shares")
    answers = often.select(key, F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("part"))
    return dealt.join(answers, [key, "part"], "left_semi").drop("part")


def _places(windows: DataFrame) -> DataFrame:
    return windows.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def remove_repeated_passages(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, text): each document without repeated passages.

    Every word goes that lies in a window of ``min_words`` consecutive words whose
    sequence also starts elsewhere, in another document or the same one. Words are
    runs of anything but space and ``\\t\\n\\v\\f\\r``; what is left is joined by single
    spaces. A null text has no words, and rows that repeat a document count as
    further places. ``doc_id`` must tell rows apart: rows without one are returned
    with all their words. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    named = texts.where("doc_id is not null")
    short = named.mapInArrow(_short_windows(min_words),
                             "doc_id long, hash long, new int, twice_hash long, place int")
    twice = stored(_repeated(short, "hash", F.col("new")).select("doc_id", "twice_hash", "place").distinct(), "windows")
    candidates = stored(_places(_repeated(twice, "twice_hash", F.lit(1))), "window-places")
    full = named.join(candidates, "doc_id").mapInArrow(_full_windows(min_words), "doc_id long, hash long, place int")
    # Full windows are at least as many as the shorter ones they hold, up to the ends of passages. Taking the
    # number of those leaves this step in one job with the next, which uses the same shuffled texts.
    found = _places(_repeated(full, "hash", F.lit(1), max(1, twice.count())))
    unnamed = texts.where("doc_id is null").withColumn("places", F.lit(None).cast("array<int>"))
    return (named.join(found, "doc_id", "left").unionByName(unnamed)
            .select("doc_id", "text", F.coalesce("places", F.array().cast("array<int>")).alias("places"))
            .mapInArrow(_cut(min_words), "doc_id long, n_words long, n_removed long, text string"))


def passage_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document of the whole table, and the digest of the rest."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
