"""Reading, holding and writing the library's tables.

A :class:`Library` is a bundle of named DataFrames: the six state tables and
the six request batches.  Tables are read lazily from a folder of Parquet
tables (``<folder>/<name>.parquet``, a file or a directory) with their declared
schemas, and any of them can be replaced by a derived DataFrame, which is how
batch operators hand a new state to the next one.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources import schema as S


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``: ``<folder>/<name>.parquet``.

    It may be a single Parquet file or a directory of part files, as written
    by :func:`save_table`.
    """
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, strict: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    With ``strict`` the file's own columns are compared first and a missing
    column raises ``ValueError``; the declared schema alone would silently
    yield nulls for it.
    """
    declared = S.ALL_TABLES[name]
    path = table_path(folder, name)
    if strict:
        present = set(spark.read.parquet(path).schema.fieldNames())
        missing = [c for c in declared.fieldNames() if c not in present]
        if missing:
            raise ValueError(f"table {name} at {path} lacks columns {missing}")
    return spark.read.schema(declared).parquet(path)


#: Rows of a large table that one task gets, see :func:`dealt`.
TASK_ROWS = 500_000


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal a large table by key over so many tasks that each gets about ``TASK_ROWS`` of ``rows``.

    Spark sizes tasks by compressed bytes, which can be many millions of narrow rows to sort or
    to hold in a hash table. A table that one task can take is left as it is. Tables dealt by
    the same key for the same ``rows`` are joined without another shuffle.
    """
    if rows <= TASK_ROWS:
        return df
    return df.repartition(max(-(-rows // TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism), *keys)


class Library:
    """The library's tables, by name, as DataFrames."""

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 tables: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = dict(tables or {})

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Library":
        return cls(spark, folder)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.folder is None:
                raise KeyError(name)
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in S.ALL_TABLES:
            raise AttributeError(name)
        return self[name]

    def replace(self, **tables: DataFrame) -> "Library":
        """A new bundle in which the given tables are replaced."""
        merged = dict(self._tables)
        merged.update(tables)
        return Library(self.spark, self.folder, merged)

    def names(self) -> Iterable[str]:
        return S.ALL_TABLES.keys()


def content_version(spark: SparkSession, folder: str, names: Iterable[str]) -> str:
    """A digest of the paths, sizes and times of the files behind the named tables.

    State kept for a folder carries it, so a table that was replaced is not taken for the old one. Only
    the file listing is read, and it is added up by Spark.
    """
    files = spark.read.format("binaryFile").load([table_path(folder, n) for n in names])
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(one)).first()
    return hashlib.sha1(f"{folder.rstrip('/')}:{count}:{total}".encode()).hexdigest()[:16]


def work_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Jobs that must survive a lost executor or a restart write their state
    there.  The setting belongs to the cluster; it is never invented here.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a shared folder for job state")
    return folder.rstrip("/")


def new_run_dir(base: str, label: str) -> str:
    """A fresh, unique folder name below ``base`` for one run's output."""
    return f"{base.rstrip('/')}/{label}/{uuid.uuid4().hex}"


def save_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as Parquet.

    Ledgers are appended to (``mode='append'``); a changed state table goes to
    a new snapshot folder, so a path that is being read is never overwritten.
    """
    df.write.mode(mode).parquet(path)


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, which must be new, and read it back."""
    save_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared work folder and read it back.

    This cuts the lineage: what follows neither plans nor computes ``df``
    again, and reads it whole even after executors are lost.
    """
    return saved(df, new_run_dir(work_dir(df.sparkSession), label))
