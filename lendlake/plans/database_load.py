"""State tables made loadable into a database that enforces every constraint of the library."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions import columns as C
from lendlake.operators.requests import Outcome, union_all
from lendlake.plans.quality import MEMBER_TABLES, REFERENCES
from lendlake.plans.sql_catalogue import CODE_LISTS
from lendlake.sources import schema as S
from lendlake.sources.tables import Library, stored


def _own_faults(table: str) -> list[Column]:
    """What is wrong with a row by itself: one reason or null per rule."""
    faults = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in S.REQUIRED[table]]
    faults += [F.when(F.length(c) > w, F.lit(f"{c} too long")) for c, w in S.WIDTHS.get(table, {}).items()]
    if table in MEMBER_TABLES:
        faults.append(F.when(F.col("email").isNotNull() & ~C.email_ok("email"), F.lit("malformed email")))
    faults += [F.when(~F.col(c).isin(list(codes)), F.lit(f"unknown {c}"))
               for child, c, parent, _, codes in REFERENCES if child == table and parent is None]
    return faults


def _one_per_email(rows: DataFrame) -> DataFrame:
    """Refuses, of the sound rows with one email, all but the one with the lowest member id."""
    sound = rows.where((F.size("_own") == 0) & F.col("email").isNotNull())
    first = sound.groupBy(C.norm("email").alias("_email")).agg(F.min("member_id").alias("_first"))
    taken = (F.size("_own") == 0) & (F.col("member_id") > F.col("_first"))
    return (rows.withColumn("_email", C.norm("email")).join(first, "_email", "left")
            .withColumn("_own", F.when(taken, F.array(F.lit("email of an earlier member"))).otherwise(F.col("_own")))
            .drop("_email", "_first"))


def _judged(lib: Library, table: str, judged: dict[str, DataFrame]) -> DataFrame:
    """The rows of ``table`` with their own faults (``_own``) and the references to refused rows (``_above``)."""
    rows = lib[table].withColumns({"_own": F.array_compact(F.array(*_own_faults(table))),
                                   "_above": F.array().cast("array<string>")})
    if table in MEMBER_TABLES:
        rows = _one_per_email(rows)
    for child, column, parent, key, _ in REFERENCES:
        if child != table or parent is None:
            continue
        refused = F.size(F.concat("_own", "_above")) > 0
        parents = (judged[parent].where(F.col(key).isNotNull()).groupBy(F.col(key).alias(column))
                   .agg(F.bool_and(refused).alias("_refused")))
        missing = F.when(F.col(column).isNotNull() & F.col("_refused").isNull(), F.lit(f"no parent for {column}"))
        above = F.when(F.col("_refused"), F.lit(f"parent of {column} refused"))
        rows = (rows.join(parents, column, "left")
                .withColumns({"_own": F.array_compact(F.array_append("_own", missing)),
                              "_above": F.array_compact(F.array_append("_above", above))}).drop("_refused"))
    return stored(rows, f"judged-{table}")


def prepare_database_load(lib: Library) -> Outcome:
    """Sets aside the rows that a database with all the library's constraints would refuse, and all that depend on them.

    A row is refused for a null in a required column, a malformed email, a value wider than its column, a reference
    without a parent row or code, or an email that a row with a lower member id has; then, table by table from
    members down to repayments, for referring to a refused row.

    ``result``: table_name, row_key and ``inherited``, true if only a refused parent stands in the way. The tables
    hold the other rows; written beside them are the code lists they refer to and, as ``refused/<table>``, the
    refused rows whole with their ``reasons``.
    """
    judged: dict[str, DataFrame] = {}
    tables, extra, results = {}, {}, []
    for name, schema in S.STATE_TABLES.items():
        judged[name] = _judged(lib, name, judged)
        reasons = judged[name].withColumn("reasons", F.concat("_own", "_above"))
        refused = reasons.where(F.size("reasons") > 0)
        tables[name] = reasons.where(F.size("reasons") == 0).select(*schema.fieldNames())
        extra[f"refused/{name}"] = refused.select(*schema.fieldNames(), "reasons")
        results.append(refused.select(F.lit(name).alias("table_name"), F.col(S.KEYS[name]).alias("row_key"),
                                      (F.size("_own") == 0).alias("inherited")))
    for name, (columns, codes) in CODE_LISTS.items():
        extra[f"{name}.parquet"] = lib.spark.createDataFrame(list(codes.items()), columns)
    return Outcome(union_all(results), tables, extra=extra)
