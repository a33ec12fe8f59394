"""Operators that follow a global arrival order without a single-task window.

A window ordered over a whole table runs in one task.  These operators cut the
order into contiguous ranges of about equal size (from approximate quantiles
of the order column), work on each range in parallel, and carry what the
earlier ranges contribute through a small per-range summary: one row per
range, so its size is bounded by the number of ranges, not by the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per range; a range is sorted inside one task.
ROWS_PER_RANGE = 250_000


def _splits(basis: DataFrame, order_col: str, rows_per_range: int) -> list[float] | None:
    """Range boundaries of ``order_col`` with about ``rows_per_range`` rows each,
    or None when one range holds everything."""
    rows = basis.count()
    ranges = max(1, math.ceil(rows / rows_per_range))
    if ranges == 1:
        return None
    probs = [i / ranges for i in range(1, ranges)]
    cuts = basis.approxQuantile(order_col, probs, 1.0 / (4 * ranges))
    return [-math.inf] + sorted(set(float(c) for c in cuts)) + [math.inf]


def _with_range(df: DataFrame, order_col: str, splits: list[float] | None) -> DataFrame:
    if splits is None:
        return df.withColumn("_range", F.lit(0.0))
    bucketed = df.withColumn("_order_d", F.col(order_col).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_order_d", outputCol="_range",
                     handleInvalid="keep").transform(bucketed)
    return out.drop("_order_d")


def assign_ids(df: DataFrame, order_col: str, start: int, id_col: str, where: Column | None = None,
               ranges_from: DataFrame | None = None, rows_per_range: int = ROWS_PER_RANGE,
               then_by: Sequence[str] = ()) -> DataFrame:
    """Numbers rows ``start``, ``start + 1``, ... in ascending ``order_col``, with no gaps.

    With ``where``, only rows meeting it are numbered and the others get a
    null id, so accepted requests are numbered in place.  The ranges are
    chosen from ``ranges_from`` (a cheap superset of the order values, such
    as the raw request column) or else from ``df`` itself.  ``order_col``,
    with ``then_by`` for rows equal in it, must be unique.  The ids depend only on the values, never on
    partitioning, so a recomputed task yields the same ids.
    """
    splits = _splits(df if ranges_from is None else ranges_from.select(order_col), order_col, rows_per_range)
    flag = F.coalesce(where, F.lit(False)) if where is not None else F.lit(True)
    ranged = _with_range(df, order_col, splits).withColumn("_take", flag)
    within = Window.partitionBy("_range").orderBy(order_col, *then_by).rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum(F.when(F.col("_take"), 1).otherwise(0)).over(within)
    if splits is None:
        return (ranged.withColumn(id_col, F.when(F.col("_take"), (F.lit(start) + running - 1).cast("long")))
                .drop("_range", "_take"))
    sizes = ranged.where(F.col("_take")).groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    # One offset row per range: at most len(splits) rows, so broadcasting it is bounded.
    return (ranged.join(F.broadcast(offsets), "_range", "left")
            .withColumn(id_col, F.when(F.col("_take"),
                                       (F.lit(start) + F.col("_offset") + running - 1).cast("long")))
            .drop("_range", "_offset", "_take"))


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str,
              rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Adds ``out_col``: the greatest ``value_col`` among rows with a lower ``order_col``.

    Null for the first row.  ``order_col`` must be unique.
    """
    splits = _splits(df.select(order_col), order_col, rows_per_range)
    ranged = _with_range(df, order_col, splits)
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = F.max(value_col).over(within)
    if splits is None:
        return ranged.withColumn(out_col, local).drop("_range")
    range_max = ranged.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
    carry = range_max.withColumn(
        "_carry",
        F.max("_range_max").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
    ).drop("_range_max")
    return (ranged.join(F.broadcast(carry), "_range")
            .withColumn(out_col, F.greatest(local, F.col("_carry")))
            .drop("_range", "_carry"))
