"""A quality classifier that weighs each document's text against its site.

A logistic model of words and letter pairs, trained on labelled documents, gives
each text's evidence. Sites (hosts) and their sections (paths) are judged by the labels
of their documents: a section's rate is drawn towards its host's, and a host's towards
that of all, the more the fewer labels it has. A document's probability combines its
text's evidence with its section's rate. Documents are dealt into folds, and each takes
the rate that the labels of the other folds give, so its own label is never counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.words import Words, slices
from lendlake.sources.tables import stored, table_path

SAMPLE_ROWS = 10_000
#: Labelled rows whose features are added up at a time, which bounds the memory for it.
_PART_ROWS = 250
FOLDS = 5
MOST_STRENGTH = 1000.0
_WORD_CELLS = 1 << 17
_PAIRS = 1 << 16
_RATIOS = 11
_PAIR_SCALE = np.float32(30)
_GAPS = np.ones(256, dtype=bool)
_GAPS[np.r_[65:91, 97:123, 128:256]] = False


class _Features:
    """Which hashed words a text has, how varied they are, and its byte pairs."""

    def __init__(self, column: pa.Array):
        w = Words(column, lower=True, gaps=_GAPS)
        rows = len(column)
        word_row = np.repeat(np.arange(rows), np.diff(w.offsets))
        cell = np.unique(word_row * _WORD_CELLS + (w.hashes & np.uint64(_WORD_CELLS - 1)).astype(np.int64))
        distinct = np.bincount(cell // _WORD_CELLS, minlength=rows)
        ratio = (distinct * (_RATIOS - 1)) // np.maximum(np.diff(w.offsets), 1)
        self.row = np.concatenate([cell // _WORD_CELLS, np.arange(rows)])
        self.cell = np.concatenate([cell % _WORD_CELLS, _WORD_CELLS + ratio])
        self.pair = w.raw[:-1].astype(np.int32) << 8 | w.raw[1:]
        self.bytes = w.row_bytes


@dataclass
class TextModel:
    """Weights of words and byte pairs, and the log-odds of the labelled rows."""

    words: np.ndarray
    pairs: np.ndarray
    bias: float
    base: float

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Log-odds that each text is good, as labelled rows were."""
        f = _Features(column)
        total = np.concatenate([[0.0], np.cumsum(self.pairs[f.pair], dtype=np.float64)])
        first = np.minimum(f.bytes[:-1], len(f.pair))
        last = np.clip(f.bytes[1:] - 1, first, len(f.pair))
        pairs = (total[last] - total[first]) * _PAIR_SCALE / np.maximum(last - first, 1)
        return self.bias + pairs + np.bincount(f.row, self.words[f.cell], len(column))


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        f = _Features(batch["text"])
        cells, values = [], []
        for r in range(batch.num_rows):
            pair, n = np.unique(f.pair[f.bytes[r]:max(f.bytes[r], f.bytes[r + 1] - 1)], return_counts=True)
            own = f.cell[f.row == r]
            cells.append(np.concatenate([own, _WORD_CELLS + _RATIOS + pair]).astype("<i4").tobytes())
            values.append(np.concatenate([np.ones(len(own)), _PAIR_SCALE * n / max(n.sum(), 1)]).astype("<f4").tobytes())
        yield pa.RecordBatch.from_arrays([batch["good"], pa.array(cells, pa.binary()), pa.array(values, pa.binary())],
                                         ["good", "cells", "values"])


def train(labelled: DataFrame, rounds: int = 120, step: float = 0.05, decay: float = 1e-4) -> TextModel:
    """A model of the rows of ``labelled`` (text, good), which must be a bounded sample.

    Only hashed features reach the driver, about 5 KB a row. Without rows of both
    kinds the model has no evidence beyond their share.
    """
    rows = (labelled.select("text", F.col("good").cast("boolean").alias("good")).where("good is not null")
            .mapInArrow(_training_rows, "good boolean, cells binary, values binary").collect())
    good = np.array([r["good"] for r in rows], dtype=np.float64)
    base = float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
    weights = np.zeros(_WORD_CELLS + _RATIOS + _PAIRS)
    bias = base
    if len(set(good)) == 2:
        parts = []
        while rows:
            some = rows[-_PART_ROWS:]
            del rows[-_PART_ROWS:]
            parts.append((np.array([r["good"] for r in some], dtype=np.float64), [len(r["cells"]) // 4 for r in some],
                          np.frombuffer(b"".join(r["cells"] for r in some), "<i4"),
                          np.frombuffer(b"".join(r["values"] for r in some), "<f4")))
        del some
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for k in range(1, rounds + 1):
            slope, missed = np.zeros_like(weights), 0.0
            for truth, sizes, cell, value in parts:
                row = np.repeat(np.arange(len(truth)), sizes)
                score = bias + np.bincount(row, value * weights[cell], len(truth))
                miss = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - truth
                slope += np.bincount(cell, value * miss[row], len(weights))
                missed += miss.sum()
            slope = slope / len(good) + decay * weights
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            weights -= step * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-6)
            bias -= step * missed / len(good)
    words = weights[:_WORD_CELLS + _RATIOS].astype(np.float32)
    return TextModel(words, weights[_WORD_CELLS + _RATIOS:].astype(np.float32), bias, base)


def _evidence(model: TextModel, text: Column) -> Column:
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = slices(iter([pa.RecordBatch.from_arrays([column], ["text"])]))
        return pa.array(np.concatenate([np.zeros(0), *(model.evidence(b["text"]) for b in parts)]))

    # Marked so that the planner keeps one call per row however many columns are made from it.
    return score.asNondeterministic()(text)


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(rate: Column) -> Column:
    bounded = F.least(F.greatest(rate, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(bounded / (1 - bounded))


def _fold(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit("fold")), F.lit(FOLDS)).cast("int")


def _strength(hosts: DataFrame) -> float:
    """How many labelled documents a host needs to count as much as the level above it.

    It follows from the share of the variance that lies between hosts (host_good, host_n), beyond
    what their numbers of documents would give by chance: none gives the upper bound.
    """
    rate = F.col("host_good") / F.col("host_n")
    row = hosts.where("host_n > 0").agg(
        F.count(F.lit(1)).alias("k"), F.sum("host_n").alias("n"), F.sum("host_good").alias("good"),
        F.sum(F.col("host_n") * F.col("host_n")).alias("squares"), F.sum(F.col("host_good") * rate).alias("between"),
        F.sum(F.col("host_good") * (1 - rate)).alias("within")).first()
    if row["k"] < 2 or row["n"] <= row["k"]:
        return MOST_STRENGTH
    between = (row["between"] - row["good"] ** 2 / row["n"]) / (row["k"] - 1)
    within = row["within"] / (row["n"] - row["k"])
    size = (row["n"] - row["squares"] / row["n"]) / (row["k"] - 1)
    shared = between - within
    return min(max(size * within / shared, 2.0), MOST_STRENGTH) if shared > 0 else MOST_STRENGTH


def site_rates(rows: DataFrame) -> DataFrame:
    """(host, path, fold, rate): the share of good documents of each section, by the labels outside the fold.

    ``rows`` has host, path, fold and good (0 to 1, null without a label) of every document. A section's
    rate is drawn towards its host's, and a host's towards that of all, the more the fewer labels it has.
    """
    others = [F.col("fold") != f for f in range(FOLDS)]
    sums = F.array(*[F.struct(F.coalesce(F.sum(F.when(o, F.col("good"))), F.lit(0.0)).alias("good"),
                              F.count(F.when(o, F.col("good"))).cast("double").alias("n")) for o in others])
    paths = stored(rows.groupBy("host", "path").agg(sums.alias("sums"))
                   .select("host", "path", F.posexplode("sums").alias("fold", "s")).select("host", "path", "fold", "s.*"), "site-sums")
    hosts = paths.groupBy("host", "fold").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    # Each label is in the sums of all folds but its own.
    strength = _strength(hosts.groupBy("host").agg(*[(F.sum(c) / (FOLDS - 1)).alias(c) for c in ("host_good", "host_n")]))
    # One row per fold.
    top = hosts.groupBy("fold").agg(((F.sum("host_good") + 1) / (F.sum("host_n") + 2)).alias("mean"))
    host = hosts.join(F.broadcast(top), "fold").select(
        F.col("host").alias("_host"), F.col("fold").alias("_fold"),
        ((F.col("host_good") + strength * F.col("mean")) / (F.col("host_n") + strength)).alias("host_rate"))
    return (paths.join(host, F.col("host").eqNullSafe(F.col("_host")) & (F.col("fold") == F.col("_fold")))
            .select("host", "path", "fold", ((F.col("good") + strength * F.col("host_rate")) / (F.col("n") + strength)).alias("rate")))


def judge_documents(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                    sample_rows: int = SAMPLE_ROWS, least: float = 0.5) -> DataFrame:
    """``docs`` with ``evidence``, ``site_rate``, ``probability`` and ``keep``.

    ``labels`` has doc_id and good. The text model is fitted on the ``sample_rows``
    labelled documents whose ids have the smallest hashes; site rates use all
    labels. A document is kept from a probability of ``least`` on. A null text
    counts as empty, a null host or path is a site of its own, and rows that repeat
    a document are judged alike. Columns named like the new ones are replaced.
    """
    sample = labels.where("good is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    model = train(docs.select("doc_id", "text").join(sample.select("doc_id", "good"), "doc_id"))
    known = labels.where("good is not null").groupBy("doc_id").agg(F.avg(F.col("good").cast("double")).alias("good"))
    sites = (docs.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path")).join(known, "doc_id", "left")
             .withColumn("fold", _fold("doc_id")))
    rates = stored(site_rates(sites), "site-rates").select(
        F.col("host").alias("_host"), F.col("path").alias("_path"), F.col("fold").alias("_fold"), F.col("rate").alias("_rate"))
    text = docs.withColumn("evidence", _evidence(model, F.col("text")))
    joined = text.join(rates, F.col(host).eqNullSafe(F.col("_host")) & F.col(path).eqNullSafe(F.col("_path"))
                       & (_fold("doc_id") == F.col("_fold")), "left")
    odds = F.col("evidence") - F.lit(model.base) + _log_odds(F.col("_rate"))
    return (joined.withColumns({"site_rate": F.col("_rate"), "probability": _chance(odds),
                                "keep": _chance(odds) >= least}).drop("_host", "_path", "_fold", "_rate"))


def usable_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, good): a document is good if it is of quality and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document of the whole table, its source being the site."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = usable_labels(spark.read.parquet(table_path(folder, "labels")))
    return judge_documents(docs, labels).select("doc_id", "source", "lang", "evidence", "site_rate", "probability", "keep")
