"""Import of request batches in which every value is text.

Each column converts by its declared type alone. A value that does not is never guessed at:
its whole row is set aside with its text as received and the names of the columns that failed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.sources.schema import REQUEST_TABLES
from lendlake.sources.tables import saved, table_path


def _pattern(kind: T.DataType) -> str:
    """How a value of a type is written; a cast alone would round money and read other date forms."""
    day = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    if isinstance(kind, T.DecimalType):
        return rf"[+-]?[0-9]+(\.[0-9]{{1,{kind.scale}}})?"
    if isinstance(kind, T.DateType):
        return day
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return day + r"( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"
    return "[+-]?[0-9]+"


def typed(text: Column, kind: T.DataType) -> Column:
    """``text`` as a value of type ``kind``, spaces around it aside; null where it does not convert."""
    if isinstance(kind, T.StringType):
        return text
    plain = F.trim(text)
    return F.when(plain.rlike(f"^{_pattern(kind)}$"), plain.try_cast(kind))


def convert(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """``raw`` typed by ``schema``, with ``failed``, the columns whose text does not convert.

    The text as received is kept in the struct ``received``; a column that ``raw`` lacks is null.
    Rows whose seq reads the same are one request.
    """
    text = {f.name: F.col(f.name) if f.name in raw.columns else F.lit(None).cast("string") for f in schema}
    values = {f.name: typed(text[f.name], f.dataType) for f in schema}
    failed = F.array_compact(F.array(*[F.when(text[c].isNotNull() & values[c].isNull(), F.lit(c)) for c in text]))
    received = F.struct(*[text[c].alias(c) for c in text])
    return (raw.withColumn("_key", F.trim(text["seq"])).dropDuplicates(["_key"])
            .select(received.alias("received"), failed.alias("failed"), *[values[c].alias(c) for c in text]))


def import_requests(raw: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Writes typed request tables below ``folder``, which must be new, and reports on every row.

    ``raw`` maps table names to their text rows. ``<name>.parquet`` gets the rows that convert,
    ``set_aside/<name>.parquet`` the others as received, with ``failed``. Returns one row per
    request: source, seq, converted and the typed columns of all tables, null where a table lacks them or
    the row was set aside.
    """
    fields = {f.name: f.dataType for name in raw for f in REQUEST_TABLES[name] if f.name != "seq"}
    parts = []
    for name, rows in raw.items():
        checked = saved(convert(rows, REQUEST_TABLES[name]), f"{folder}/checked/{name}.parquet")
        fine = F.size("failed") == 0
        good = saved(checked.where(fine).select(*REQUEST_TABLES[name].fieldNames()), table_path(folder, name))
        aside = checked.where(~fine)
        saved(aside.select("received.*", "failed"), table_path(f"{folder}/set_aside", name))
        parts += [good.withColumns({"source": F.lit(name), "converted": F.lit(True)}),
                  aside.select("seq", F.lit(name).alias("source"), F.lit(False).alias("converted"))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select("source", "seq", "converted", *[F.col(c).cast(t).alias(c) for c, t in fields.items()])
