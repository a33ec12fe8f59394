"""Removal of lines that other documents hold too.

Lines travel as 64-bit hashes of their keys, never as text. Hashes found in two
documents or more are indexed in shards: a minimal perfect hash gives each one a
slot in plain arrays of fingerprints, counts and first documents, and the
documents' line hashes look their answers up there. A shard that many lines ask
for, such as one with a banner of every page, is answered by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.perfect_hash import PerfectHash
from lendlake.llm.words import BYTE_LOWER, IS_SPACE, slices, spans_hash, text_bytes
from lendlake.sources.tables import stored, table_path

SHARD_KEYS = 250_000
LEAST_SHARDS = 64
TASK_LINES = 500_000

_INDEX = ("shard long, parts long, sizes array<long>, bits binary, fingerprints binary, counts binary, "
          "first_docs binary")


def _line_hashes(least_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw, rows = text_bytes(batch["text"])
            breaks = np.flatnonzero(raw == 10)
            starts = np.sort(np.concatenate([rows[:-1], breaks + 1]), kind="stable")
            ends = np.sort(np.concatenate([rows[1:], breaks]), kind="stable")
            owner = np.searchsorted(breaks, rows[:-1]) + np.arange(batch.num_rows)
            row = np.searchsorted(owner, np.arange(len(starts)), "right") - 1
            number = np.arange(len(starts)) - owner[row]
            inked = np.flatnonzero(~IS_SPACE[raw])
            a, b = np.searchsorted(inked, starts), np.searchsorted(inked, ends)
            full = b > a
            first, last = inked[a[full]], inked[b[full] - 1] + 1
            points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
            long = points[last] - points[first] >= least_chars
            hashes = spans_hash(BYTE_LOWER[raw], first[long], last[long]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row[full][long])), pa.array(hashes),
                 pa.array(number[full][long].astype(np.int32))], ["doc_id", "hash", "line"])

    return run


def line_hashes(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """(doc_id, hash, line): the lines whose keys are long enough, numbered from 0."""
    return (docs.where("doc_id is not null").select("doc_id", "text")
            .mapInArrow(_line_hashes(least_chars), "doc_id long, hash long, line int"))


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    keys = rows["hash"].to_numpy()
    perfect = PerfectHash.build(keys)
    order = np.argsort(perfect.slots(keys))
    counts = rows["count"].to_numpy()[order]
    return pd.DataFrame({
        "shard": rows["shard"][:1], "parts": [1 + int(counts.sum()) // TASK_LINES], "sizes": [perfect.sizes],
        "bits": [perfect.bits], "fingerprints": [keys[order].tobytes()], "counts": [counts.tobytes()],
        "first_docs": [rows["first_doc"].to_numpy()[order].tobytes()]})


def _probe(lines: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    if lines.empty or index.empty:
        return lines[:0][["doc_id", "line"]]
    held = index.iloc[0]
    keys = lines["hash"].to_numpy()
    slot = PerfectHash(list(held["sizes"]), held["bits"]).slots(keys)
    known = (slot >= 0) & (np.frombuffer(held["fingerprints"], np.int64)[slot] == keys)
    repeated = known & (np.frombuffer(held["counts"], np.int64)[slot] > 1)
    later = repeated & (np.frombuffer(held["first_docs"], np.int64)[slot] != lines["doc_id"].to_numpy())
    return lines.loc[later, ["doc_id", "line"]]


def repeated_lines(lines: DataFrame) -> DataFrame:
    """(doc_id, line) of the lines that a document with a smaller id holds too.

    Fingerprints keep all 64 bits of a hash, so that a unique line is only lost
    if its whole hash equals another's. There are enough shards for all lines,
    which hashing spreads evenly, and a shard with very frequent ones has more parts.
    """
    lines = stored(lines, "line-hashes")
    counts = (lines.groupBy("hash")
              .agg(F.count(F.lit(1)).alias("count"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
              .where("first_doc <> last_doc").drop("last_doc"))
    counts = stored(counts, "repeated-lines")
    shards = max(LEAST_SHARDS, -(-counts.count() // SHARD_KEYS), -(-lines.count() // TASK_LINES))
    shard = F.pmod("hash", F.lit(shards)).alias("shard")
    index = stored(counts.select(shard, "*").groupBy("shard").applyInPandas(_build, _INDEX), "line-index")
    tasks = index.select(F.col("shard").alias("of"), F.col("parts").alias("tasks"))
    asked = (lines.select(shard, "*").join(tasks, F.col("shard") == F.col("of"))
             .select("shard", "doc_id", "hash", "line", F.pmod(F.xxhash64("doc_id", "line"), "tasks").alias("part")))
    answers = index.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return (asked.groupBy("shard", "part").cogroup(answers.groupBy("shard", "part"))
            .applyInPandas(_probe, "doc_id long, line int"))


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``docs`` with the lines removed that a document with a smaller id holds.

    A line's key is the line without space and ``\\t\\n\\v\\f\\r`` at both ends and with
    A-Z in lower case; keys of fewer than ``least_chars`` code points never go.
    Returns all columns of ``docs`` with the new text, and ``n_lines`` (before) and
    ``n_dropped`` in place of any columns of these names. A null text stays null and counts as one empty line; rows
    without an id keep all their lines and take none from others; rows that share
    an id count as one document.
    """
    dropped = (repeated_lines(line_hashes(docs, least_chars)).distinct()
               .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("line").alias("_lines")))
    joined = docs.join(dropped, F.col("doc_id") == F.col("_id"), "left")
    split = F.split(F.coalesce("text", F.lit("")), "\n")

    def rest(lines):
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_lines"))
        return F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.get(F.transform(F.array(split), rest), F.lit(0)))
    n_dropped = F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines")).cast("long")
    return (joined.withColumns({"n_lines": F.size(split).cast("long"), "n_dropped": n_dropped, "text": text})
            .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped"))


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of what is left of each document of the whole table."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
