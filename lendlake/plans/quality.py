"""Data-quality checks: the constraints the library declares, as jobs that
return the violating rows, plus a nightly audit of counts and a checked load.

Each check reads only the columns it tests.  Per-row checks (nulls, widths,
formats) are one projection and an ``explode`` of the failing column names;
key and uniqueness checks are a grouped count; references are anti-joins
against the parent keys.  Large tables are dealt by the key that is checked,
so that a task's memory does not grow with the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions import columns as C
from lendlake.sources import schema as S
from lendlake.sources.tables import Library, dealt, read_table, save_table, saved, stored, table_path

MEMBER_TABLES = ("members", "archived_members")


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _explode_names(df: DataFrame, table: str, key: str, failing: dict[str, F.Column],
                   key_alias: str = "row_key") -> DataFrame:
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in failing.items()]))
    return df.select(F.lit(table).alias("table_name"), F.col(key).alias(key_alias),
                     F.explode(names).alias("column_name"))


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


# -- not null ----------------------------------------------------------------

CHECK_NOT_NULL_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, {S.KEYS[t]} AS row_key, '{c}' AS column_name FROM {t} WHERE {c} IS NULL"
    for t in S.STATE_TABLES for c in S.REQUIRED[t]])


def check_not_null(lib: Library) -> DataFrame:
    """One row per row and required column that is null."""
    frames = []
    for table in S.STATE_TABLES:
        key = S.KEYS[table]
        failing = {c: F.col(c).isNull() for c in S.REQUIRED[table]}
        frames.append(_explode_names(lib[table], table, key, failing))
    return _union(frames)


# -- primary keys ------------------------------------------------------------

CHECK_PRIMARY_KEYS_SQL = _sql_union(
    [f"SELECT '{t}' AS table_name, {S.KEYS[t]} AS key_value, count(*)::BIGINT AS occurrences FROM {t} "
     f"GROUP BY {S.KEYS[t]} HAVING count(*) > 1 OR {S.KEYS[t]} IS NULL" for t in S.STATE_TABLES]
    + ["SELECT 'members+archived_members', member_id, 2::BIGINT FROM "
       "(SELECT DISTINCT member_id FROM members WHERE member_id IN (SELECT member_id FROM archived_members))"])


def _faulty_keys(rows: DataFrame, table: str) -> DataFrame:
    """(table_name, key_value, occurrences) of the keys of ``rows`` that are null or repeated."""
    keys = rows.select(F.col(S.KEYS[table]).alias("key_value"))
    return (dealt(keys, keys.count(), "key_value").groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences"))
            .where((F.col("occurrences") > 1) | F.col("key_value").isNull())
            .select(F.lit(table).alias("table_name"), "key_value", "occurrences"))


def check_primary_keys(lib: Library) -> DataFrame:
    """Key values that are null or repeated, and member ids both current and archived."""
    frames = [_faulty_keys(lib[table], table) for table in S.STATE_TABLES]
    both = (lib.members.select(F.col("member_id").alias("key_value")).where(F.col("key_value").isNotNull())
            .distinct()
            .join(lib.archived_members.select(F.col("member_id").alias("key_value")), "key_value", "left_semi")
            .select(F.lit("members+archived_members").alias("table_name"), "key_value",
                    F.lit(2).cast("long").alias("occurrences")))
    return _union(frames + [both])


# -- emails ------------------------------------------------------------------

CHECK_UNIQUE_EMAILS_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, lower(rtrim(email)) AS email_key, count(*)::BIGINT AS holders, "
    f"list_sort(list(member_id)) AS member_ids FROM {t} WHERE email IS NOT NULL "
    f"GROUP BY lower(rtrim(email)) HAVING count(*) >= 2" for t in MEMBER_TABLES])


def check_unique_emails(lib: Library) -> DataFrame:
    """Emails held by two or more rows of one member table, compared lower-cased
    with trailing spaces removed (leading spaces count)."""
    frames = []
    for table in MEMBER_TABLES:
        frames.append(lib[table].where(F.col("email").isNotNull())
                      .groupBy(C.norm("email").alias("email_key"))
                      .agg(F.count(F.lit(1)).alias("holders"),
                           F.array_sort(F.collect_list("member_id")).alias("member_ids"))
                      .where(F.col("holders") >= 2)
                      .select(F.lit(table).alias("table_name"), "email_key", "holders", "member_ids"))
    return _union(frames)


CHECK_EMAIL_FORMAT_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, member_id, email FROM {t} "
    f"WHERE email IS NOT NULL AND NOT (email LIKE '%_@_%._%')" for t in MEMBER_TABLES])


def check_email_format(lib: Library) -> DataFrame:
    """Stored emails that fail the library's pattern; null passes."""
    return _union([
        lib[t].where(F.col("email").isNotNull() & ~C.email_ok("email"))
        .select(F.lit(t).alias("table_name"), "member_id", "email") for t in MEMBER_TABLES])


# -- references --------------------------------------------------------------

# (child table, column, parent table and key, or a fixed code list)
REFERENCES: tuple[tuple[str, str, str | None, str | None, tuple[int, ...]], ...] = (
    ("copies", "item_type_id", None, None, tuple(S.ITEM_TYPES)),
    ("copies", "item_status_id", None, None, tuple(S.ITEM_STATUSES)),
    ("loans", "member_id", "members", "member_id", ()),
    ("loans", "item_id", "copies", "item_id", ()),
    ("overdue_fines", "loan_id", "loans", "loan_id", ()),
    ("overdue_fines", "member_id", "members", "member_id", ()),
    ("repayments", "overdue_fine_id", "overdue_fines", "overdue_fine_id", ()),
    ("repayments", "member_id", "members", "member_id", ()),
    ("repayments", "repayment_method_id", None, None, tuple(S.REPAYMENT_METHODS)),
)


def _fk_sql(child: str, col: str, parent: str | None, pkey: str | None, codes: tuple[int, ...]) -> str:
    head = (f"SELECT '{child}' AS child_table, {S.KEYS[child]}::BIGINT AS child_key, '{col}' AS column_name, "
            f"{col}::BIGINT AS missing_value FROM {child} c WHERE {col} IS NOT NULL AND ")
    if parent is None:
        return head + f"{col} NOT IN ({', '.join(str(x) for x in codes)})"
    return head + f"NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pkey} = c.{col})"


CHECK_FOREIGN_KEYS_SQL = _sql_union([_fk_sql(*r) for r in REFERENCES])


def check_foreign_keys(lib: Library) -> DataFrame:
    """Rows whose non-null reference has no parent row or code, for all nine references."""
    frames = []
    sizes = {t: lib[t].count() for r in REFERENCES if r[2] for t in (r[0], r[2])}
    for child, col, parent, pkey, codes in REFERENCES:
        rows = lib[child].where(F.col(col).isNotNull()).select(S.KEYS[child], col)
        if parent is None:
            bad = rows.where(~F.col(col).isin(list(codes)))
        else:
            most = max(sizes[child], sizes[parent])
            keys = lib[parent].select(F.col(pkey).alias("_parent")).where(F.col("_parent").isNotNull())
            bad = dealt(rows, most, col).join(dealt(keys, most, "_parent"), F.col(col) == F.col("_parent"), "left_anti")
        frames.append(bad.select(F.lit(child).alias("child_table"),
                                 F.col(S.KEYS[child]).cast("long").alias("child_key"),
                                 F.lit(col).alias("column_name"),
                                 F.col(col).cast("long").alias("missing_value")))
    return _union(frames)


# -- widths ------------------------------------------------------------------

CHECK_VALUE_BOUNDS_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, {S.KEYS[t]} AS row_key, '{c}' AS column_name, "
    f"CAST(length({c}) AS INTEGER) AS length FROM {t} WHERE length({c}) > {w}"
    for t, widths in S.WIDTHS.items() for c, w in widths.items()])


def check_value_bounds(lib: Library) -> DataFrame:
    """One row per row and text column longer than its declared width."""
    frames = []
    for table, widths in S.WIDTHS.items():
        key = S.KEYS[table]
        df = lib[table]
        over = F.array_compact(F.array(*[
            F.when(F.length(c) > w, F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length")))
            for c, w in widths.items()]))
        frames.append(df.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"),
                                F.explode(over).alias("_o"))
                      .select("table_name", "row_key", "_o.column_name", F.col("_o.length").cast("int").alias("length")))
    return _union(frames)


# -- nightly audit -----------------------------------------------------------

AUDIT_ROWS: tuple[tuple[str, str], ...] = tuple(
    [(t, "not_null") for t in S.STATE_TABLES]
    + [(t, "primary_key") for t in S.STATE_TABLES]
    + [(t, "foreign_key") for t in ("copies", "loans", "overdue_fines", "repayments")]
    + [(t, c) for t in MEMBER_TABLES for c in ("unique_email", "email_format")]
    + [(t, "value_width") for t in ("members", "archived_members", "copies")])


def violating_rows(lib: Library) -> dict[str, DataFrame]:
    """The violating rows of every check, by check name."""
    return {
        "not_null": check_not_null(lib),
        "primary_key": check_primary_keys(lib),
        "unique_email": check_unique_emails(lib),
        "email_format": check_email_format(lib),
        "foreign_key": check_foreign_keys(lib),
        "value_width": check_value_bounds(lib),
    }


def data_quality_audit(lib: Library, rows: dict[str, DataFrame] | None = None) -> DataFrame:
    """Violation counts per state table and check: 23 rows, zeros included.

    ``rows`` are the violating rows by check name, if they are at hand already.
    """
    v = rows or violating_rows(lib)
    counted = _union([
        v["not_null"].groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("check_name", F.lit("not_null")),
        v["primary_key"].groupBy("table_name").agg(F.sum("occurrences").alias("n"))
        .withColumn("check_name", F.lit("primary_key")),
        v["unique_email"].groupBy("table_name").agg(F.sum("holders").alias("n"))
        .withColumn("check_name", F.lit("unique_email")),
        v["email_format"].groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("check_name", F.lit("email_format")),
        v["foreign_key"].groupBy(F.col("child_table").alias("table_name")).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("check_name", F.lit("foreign_key")),
        v["value_width"].groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("check_name", F.lit("value_width")),
    ])
    grid = lib.spark.createDataFrame(list(AUDIT_ROWS), "table_name string, check_name string")
    return (grid.join(counted, ["table_name", "check_name"], "left")
            .select("table_name", "check_name", F.coalesce("n", F.lit(0)).cast("long").alias("violations")))


def write_audit(lib: Library, folder: str, day: dt.date) -> DataFrame:
    """Writes the audit counts as a table dated ``day`` and each check's rows beside it.

    Layout: ``<folder>/audit_date=<day>/counts`` and ``.../rows/<check>``.
    Returns the counts as read back from what was written.
    """
    base = f"{folder.rstrip('/')}/audit_date={day.isoformat()}"
    rows = {name: saved(found, f"{base}/rows/{name}") for name, found in violating_rows(lib).items()}
    return saved(data_quality_audit(lib, rows), f"{base}/counts")


# -- checked load ------------------------------------------------------------

LOAD_SNAPSHOT_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows_read, "
    f"count(*) FILTER (WHERE NOT bad)::BIGINT AS rows_kept, count(*) FILTER (WHERE bad)::BIGINT AS rows_set_aside "
    f"FROM (SELECT ({S.KEYS[t]} IS NULL OR count(*) OVER (PARTITION BY {S.KEYS[t]}) > 1 OR "
    + " OR ".join(f"{c} IS NULL" for c in S.REQUIRED[t]) + f") AS bad FROM {t})"
    for t in S.STATE_TABLES])


class LoadedSnapshot:
    """The kept rows of each state table, the set-aside rows, and the counts."""

    def __init__(self, tables: Library, quarantine: DataFrame, summary: DataFrame):
        self.tables = tables
        self.quarantine = quarantine
        self.summary = summary

    def write_quarantine(self, path: str) -> None:
        save_table(self.quarantine, path, mode="append")

    def write(self, folder: str) -> DataFrame:
        """Writes the kept rows as ``<folder>/<table>.parquet``, which opens as a library, and the
        rows set aside as ``<folder>/quarantine``. Returns the counts per table of what was written."""
        aside = (saved(self.quarantine, f"{folder}/quarantine").groupBy("table_name")
                 .agg(F.lit(0).cast("long").alias("kept"), F.count(F.lit(1)).alias("aside")))
        # A count without groups has a row for an empty table too.
        kept = [saved(self.tables[t], table_path(folder, t)).agg(F.count(F.lit(1)).alias("kept"))
                .select(F.lit(t).alias("table_name"), "kept", F.lit(0).cast("long").alias("aside")) for t in S.STATE_TABLES]
        return (_union([aside, *kept]).groupBy("table_name")
                .agg(F.sum(F.col("kept") + F.col("aside")).alias("rows_read"), F.sum("kept").alias("rows_kept"),
                     F.sum("aside").alias("rows_set_aside")))


def _screen(df: DataFrame, table: str, faulty: DataFrame) -> DataFrame:
    """``df`` with the reason to set a row aside, if any; ``faulty`` are the tables' :func:`_faulty_keys`."""
    key = S.KEYS[table]
    repeated = (faulty.where((F.col("table_name") == table) & F.col("key_value").isNotNull())
                .select(F.col("key_value").alias("_dup"), F.lit(True).alias("_repeated")))
    flagged = df.join(repeated, df[key] == repeated["_dup"], "left").drop("_dup")
    reason = F.when(F.col(key).isNull(), F.lit("null key")).when(
        F.coalesce("_repeated", F.lit(False)), F.lit("repeated key"))
    for c in S.REQUIRED[table]:
        reason = reason.when(F.col(c).isNull(), F.lit(f"null {c}"))
    return flagged.withColumn("_reason", reason).drop("_repeated")


def load_snapshot(spark: SparkSession, folder: str) -> LoadedSnapshot:
    """Reads the six state tables with their declared schemas and screens them.

    A missing column raises ``ValueError``.  A row is set aside when its key
    is null or repeated (every row of a repeated key) or a required column is
    null; references, formats and widths are checked elsewhere.

    The faulty keys are few and are stored first, so Spark can send them to the
    tables' rows instead of sorting whole tables by key.
    """
    kept: dict[str, DataFrame] = {}
    quarantine, summary = [], []
    tables = {t: read_table(spark, folder, t, strict=True) for t in S.STATE_TABLES}
    faulty = stored(_union([_faulty_keys(rows, t) for t, rows in tables.items()]), "faulty-keys")
    for table, rows in tables.items():
        screened = _screen(rows, table, faulty)
        kept[table] = screened.where(F.col("_reason").isNull()).drop("_reason")
        bad = screened.where(F.col("_reason").isNotNull())
        quarantine.append(bad.select(F.lit(table).alias("table_name"),
                                     F.col(S.KEYS[table]).alias("row_key"),
                                     F.col("_reason").alias("reason"),
                                     F.to_json(F.struct(*S.STATE_TABLES[table].fieldNames())).alias("row")))
        summary.append(screened.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(F.col("_reason").isNull(), 1)).alias("rows_kept"),
            F.count(F.when(F.col("_reason").isNotNull(), 1)).alias("rows_set_aside"))
            .select(F.lit(table).alias("table_name"), "rows_read", "rows_kept", "rows_set_aside"))
    return LoadedSnapshot(Library(spark, None, kept), _union(quarantine), _union(summary))


DATA_QUALITY_AUDIT_SQL = f"""
WITH nn AS ({CHECK_NOT_NULL_SQL}),
pk AS ({CHECK_PRIMARY_KEYS_SQL}),
ue AS ({CHECK_UNIQUE_EMAILS_SQL}),
ef AS ({CHECK_EMAIL_FORMAT_SQL}),
fk AS ({CHECK_FOREIGN_KEYS_SQL}),
vb AS ({CHECK_VALUE_BOUNDS_SQL}),
counted AS (
  SELECT table_name, 'not_null' AS check_name, count(*) AS n FROM nn GROUP BY 1
  UNION ALL SELECT table_name, 'primary_key', sum(occurrences) FROM pk GROUP BY 1
  UNION ALL SELECT table_name, 'unique_email', sum(holders) FROM ue GROUP BY 1
  UNION ALL SELECT table_name, 'email_format', count(*) FROM ef GROUP BY 1
  UNION ALL SELECT child_table, 'foreign_key', count(*) FROM fk GROUP BY 1
  UNION ALL SELECT table_name, 'value_width', count(*) FROM vb GROUP BY 1)
SELECT g.table_name, g.check_name, CAST(coalesce(c.n, 0) AS BIGINT) AS violations
FROM (VALUES {", ".join(f"('{t}', '{c}')" for t, c in AUDIT_ROWS)}) g(table_name, check_name)
LEFT JOIN counted c ON g.table_name = c.table_name AND g.check_name = c.check_name
"""
