"""Mixing of sources to target weights by repeating documents.

Each source's words are summed, its target share gives a repetition rate, and
every document of the source is taken as often as the whole part of that rate
says, plus once more with a chance equal to the fraction. The chance comes from a
seeded hash of the document's id, so reruns take the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.sources.tables import stored, table_path

WEIGHTS = (3, 1, 2)
WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: str):
    """Number of words: runs of anything but space and ``\\t\\n\\v\\f\\r``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """(source, source_size, target), one row per source, null being one too.

    Sources in code point order, null last, get the weights in turn. Together they
    aim at ``share`` times all words, each at no more than ``most`` times its own;
    what is above that goes to the others by weight. The windows run over the
    sources alone, one row each.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighed = sums.select("source", "source_size", (F.col("source_size") * F.lit(float(most))).alias("cap"),
                          F.get(F.array(*(F.lit(float(w)) for w in weights)), turn).alias("weight"))
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_ = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = weighed.select("*", ((total - full) / open_).alias("level"))
    return level.select("source", "source_size",
                        F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target"))


def with_copies(sized: DataFrame, targets: DataFrame, seed: int = 1) -> DataFrame:
    """``sized`` with its source's ``source_size`` and ``target``, and ``copies`` to take."""
    named = targets.withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    return (sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("copies", (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 1) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, and no other change.

    Sizes are word counts, so documents without words follow their source's rate
    too. Rows without an id share one draw; rows without a source form a source.
    """
    targets = source_targets(docs.select("source", word_count("text").alias("size")), weights, share, most)
    keyed = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    return (with_copies(keyed, targets, seed)
            .select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each document of the whole table, in words."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    return with_copies(sized, source_targets(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
