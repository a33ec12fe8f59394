"""Building blocks of the batch change operators.

A batch of requests is screened row by row (every check is a column
expression), the first failing check names the rejection reason, and winners
among competing requests are picked with aggregates rather than per-key
windows, so one very popular key never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_requests(requests: DataFrame, key: str = "seq") -> DataFrame:
    """One row per request: redelivered copies share ``seq`` and are identical."""
    return requests.dropDuplicates([key])


def first_failure(checks: Sequence[tuple[Column, str]]) -> Column:
    """Reason of the first check whose condition holds, null when none does.

    A condition that evaluates to null is treated as not failing, so write
    each condition to be true exactly when the request must be rejected.
    """
    expr = None
    for cond, reason in checks:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(reason)) if expr is None else expr.when(c, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def has_match(df: DataFrame, other: DataFrame, left_on: str | Sequence[str],
              right_on: str | Sequence[str] | None = None, flag: str = "_hit") -> DataFrame:
    """Adds boolean ``flag``: whether a row of ``other`` has the same key.

    ``other`` is reduced to its distinct keys first, so the left rows are never
    multiplied.
    """
    lk = [left_on] if isinstance(left_on, str) else list(left_on)
    rk = lk if right_on is None else ([right_on] if isinstance(right_on, str) else list(right_on))
    keys = other.select(*[F.col(r).alias(f"_k{i}") for i, r in enumerate(rk)]).distinct() \
        .withColumn(flag, F.lit(True))
    cond = [df[l] == keys[f"_k{i}"] for i, l in enumerate(lk)]
    out = df.join(keys, cond, "left")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))) \
        .drop(*[f"_k{i}" for i in range(len(lk))])


class Outcome:
    """What a batch change operator produces.

    ``result`` has one row per distinct request (or the changed table, as the
    operator documents); ``tables`` holds the new state tables by name;
    ``rejected`` holds the rejected requests with their ``reason``, if the job takes requests;
    ``added`` holds just the rows the batch created, by kind; ``extra`` holds
    other tables to keep with the new state.  ``changed`` holds, by state table, the whole
    rows that the batch added or altered, and ``removed`` the rows that it took out, so the
    new tables can also be had from the old ones without writing them anew.
    """

    def __init__(self, result: DataFrame, tables: dict[str, DataFrame], rejected: DataFrame | None = None,
                 added: dict[str, DataFrame] | None = None, extra: dict[str, DataFrame] | None = None,
                 changed: dict[str, DataFrame] | None = None, removed: dict[str, DataFrame] | None = None):
        self.result = result
        self.tables = tables
        self.rejected = rejected
        self.added = added or {}
        self.extra = extra or {}
        self.changed = changed or {}
        self.removed = removed or {}

    def write(self, folder: str, name: str) -> None:
        """Writes the new tables as ``<folder>/<table>.parquet``, the rejected requests as
        ``<folder>/rejected/<name>`` and the ``extra`` tables as ``<folder>/<table>``.  ``folder`` must be new."""
        base = folder.rstrip("/")
        for table, df in self.tables.items():
            df.write.mode("errorifexists").parquet(f"{base}/{table}.parquet")
        if self.rejected is not None:
            self.rejected.write.mode("errorifexists").parquet(f"{base}/rejected/{name}")
        for table, df in self.extra.items():
            df.write.mode("errorifexists").parquet(f"{base}/{table}")


def earliest_where(df: DataFrame, key: Sequence[str], cond: Column, flag: str, order: str = "seq") -> DataFrame:
    """Adds boolean ``flag``: ``cond`` holds and the row has the lowest ``order``
    among rows of its key for which ``cond`` holds.

    The minimum per key is a partial aggregate; the join back is on
    (key, order), so the rows of a very popular key spread over many tasks.
    """
    key = list(key)
    present = F.coalesce(cond, F.lit(False))
    for k in key:
        present = present & F.col(k).isNotNull()
    firsts = (df.where(present).groupBy(*key).agg(F.min(order).alias("_min_order"))
              .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)], "_min_order"))
    on = [df[k] == firsts[f"_k{i}"] for i, k in enumerate(key)] + [df[order] == firsts["_min_order"]]
    return df.join(firsts, on, "left").select(df["*"], firsts["_min_order"].isNotNull().alias(flag))


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """The rows of all ``parts``, by column name."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
