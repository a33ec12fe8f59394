"""Desk reports: catalogue search, due and overdue lists, loan histories, counts.

Each report is a function of a :class:`~lendlake.sources.tables.Library` and
its parameters, returning a lazy DataFrame.  The constants ending in ``_SQL``
state the same result in plain SQL over tables registered under their own
names, with the default parameters; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions import columns as C
from lendlake.sources import schema as S
from lendlake.sources.tables import Library

DEFAULT_SEARCH = "of"
DEFAULT_DAY = dt.date(2024, 6, 14)
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0)
DEFAULT_OVERDUE_AS_OF = dt.datetime(2025, 1, 1, 12, 0)
BUSIEST_MEMBER = 7

_FULL_NAME_SQL = "concat(coalesce(m.first_name, ''), ' ', coalesce(m.last_name, ''))"
_TYPE_SQL = ("CASE c.item_type_id WHEN 1 THEN 'Book' WHEN 2 THEN 'Journal' "
             "WHEN 3 THEN 'DVD' WHEN 4 THEN 'Other Media' END")
_STATUS_SQL = ("CASE c.item_status_id WHEN 1 THEN 'Available' WHEN 2 THEN 'On Loan' "
               "WHEN 3 THEN 'Overdue' WHEN 4 THEN 'Lost/Removed' END")


def _ts(value: dt.datetime | dt.date | str) -> F.Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def _date(value: dt.date | str) -> F.Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value)


# -- search -----------------------------------------------------------------

SEARCH_CATALOG_SQL = """
SELECT item_id, item_title, item_type_id, author, year_of_publication, date_added,
       isbn, item_status_id, date_removed
FROM copies
WHERE lower(item_title) LIKE '%of%'
ORDER BY year_of_publication DESC
"""


def search_catalog(lib: Library, term: str | None = DEFAULT_SEARCH) -> DataFrame:
    """Every copy whose title contains ``term`` (LIKE wildcards and sets), newest first.

    The match ignores case (simple lower-casing) and includes any status.  An
    empty term matches every copy, a null term none.  Equal years are broken
    by item_id so the order is repeatable.
    """
    copies = lib.copies
    return (copies.where(C.title_matches("item_title", term))
            .orderBy(F.col("year_of_publication").desc(), F.col("item_id")))


# -- due soon and overdue ----------------------------------------------------

LOANS_DUE_SOON_SQL = f"""
SELECT l.loan_id, {_FULL_NAME_SQL} AS member_name, c.item_title, l.due_date
FROM loans l
JOIN members m ON l.member_id = m.member_id
JOIN copies c ON l.item_id = c.item_id
WHERE l.date_returned IS NULL AND l.due_date <= DATE '2025-01-06'
"""


def loans_due_soon(lib: Library, as_of: dt.datetime | dt.date | str = DEFAULT_AS_OF,
                   days: int = 5) -> DataFrame:
    """Open loans due on or before the date of ``as_of`` plus ``days``.

    There is no lower bound, so loans already overdue are listed too.  Loans
    of unknown members or copies are left out.
    """
    limit = F.date_add(F.to_date(_ts(as_of)), days)
    open_loans = lib.loans.where(F.col("date_returned").isNull() & (F.col("due_date") <= limit))
    members = lib.members.select("member_id", C.full_name().alias("member_name"))
    copies = lib.copies.select("item_id", "item_title")
    return (open_loans.join(members, "member_id").join(copies, "item_id")
            .select("loan_id", "member_name", "item_title", "due_date"))


OVERDUE_LOANS_SQL = f"""
SELECT l.loan_id, {_FULL_NAME_SQL} AS full_name, c.item_title, {_TYPE_SQL} AS item_type,
       l.date_taken_out, l.due_date,
       CAST((DATE '2025-01-01' - l.due_date) * 0.1 AS DECIMAL(12,1)) AS overdue_fee
FROM loans l
JOIN members m ON l.member_id = m.member_id
JOIN copies c ON l.item_id = c.item_id
WHERE l.date_returned IS NULL AND TIMESTAMP '2025-01-01 12:00:00' > CAST(l.due_date AS TIMESTAMP)
  AND c.item_type_id IN (1, 2, 3, 4)
ORDER BY l.date_taken_out DESC
"""


def overdue_loans(lib: Library, as_of: dt.datetime | str = DEFAULT_OVERDUE_AS_OF) -> DataFrame:
    """Open loans past due at the moment ``as_of``, with the fee accrued so far.

    A due date is taken as midnight, so a loan due on the day of ``as_of`` is
    listed after midnight with fee 0.0.  The fee is days past due x 0.1,
    exact and uncapped.  Latest taken out first, ties by loan_id.
    """
    moment = _ts(as_of)
    loans = lib.loans.where(F.col("date_returned").isNull()
                            & (moment > F.col("due_date").cast(T.TimestampNTZType())))
    members = lib.members.select("member_id", C.full_name().alias("full_name"))
    copies = lib.copies.where(C.is_known("item_type_id", S.ITEM_TYPES)).select(
        "item_id", "item_title", C.type_name().alias("item_type"))
    days = C.days_between("due_date", F.to_date(moment))
    return (loans.join(members, "member_id").join(copies, "item_id")
            .select("loan_id", "full_name", "item_title", "item_type", "date_taken_out", "due_date",
                    (days * F.lit(Decimal("0.1"))).cast("decimal(12,1)").alias("overdue_fee"))
            .orderBy(F.col("date_taken_out").desc(), F.col("loan_id")))


# -- loan histories ----------------------------------------------------------

_HISTORY_COLS = ["full_name", "loan_id", "date_taken_out", "due_date", "date_returned", "overdue_fine",
                 "item_title", "item_type", "author", "year_of_publication", "date_added", "isbn",
                 "item_status"]

LOAN_HISTORY_DETAILS_SQL = f"""
SELECT {_FULL_NAME_SQL} AS full_name, l.loan_id, l.date_taken_out, l.due_date, l.date_returned,
       f.overdue_fine, c.item_title, {_TYPE_SQL} AS item_type, c.author, c.year_of_publication,
       c.date_added, c.isbn, {_STATUS_SQL} AS item_status
FROM overdue_fines f
JOIN loans l ON f.loan_id = l.loan_id
JOIN members m ON f.member_id = m.member_id
JOIN copies c ON l.item_id = c.item_id
WHERE c.item_type_id IN (1, 2, 3, 4) AND c.item_status_id IN (1, 2, 3, 4)
"""


def _described_copies(lib: Library) -> DataFrame:
    return (lib.copies.where(C.is_known("item_type_id", S.ITEM_TYPES)
                             & C.is_known("item_status_id", S.ITEM_STATUSES))
            .select("item_id", "item_title", C.type_name().alias("item_type"), "author",
                    "year_of_publication", "date_added", "isbn", C.status_name().alias("item_status")))


def loan_history_details(lib: Library) -> DataFrame:
    """One row per fine with its loan, the member named on the fine and the copy.

    Fines whose loan, member or copy is missing, or whose copy has an unknown
    type or status code, give no row; unfined loans give none either.  The
    status shown is the copy's current one.
    """
    fines = lib.overdue_fines.select("loan_id", "member_id", "overdue_fine")
    loans = lib.loans.select("loan_id", "item_id", "date_taken_out", "due_date", "date_returned")
    members = lib.members.select("member_id", C.full_name().alias("full_name"))
    return (fines.join(loans, "loan_id").join(members, "member_id")
            .join(_described_copies(lib), "item_id").select(*_HISTORY_COLS))


LOAN_HISTORY_ALL_LOANS_SQL = f"""
SELECT {_FULL_NAME_SQL} AS full_name, l.loan_id, l.date_taken_out, l.due_date, l.date_returned,
       f.overdue_fine, c.item_title, {_TYPE_SQL} AS item_type, c.author, c.year_of_publication,
       c.date_added, c.isbn, {_STATUS_SQL} AS item_status
FROM loans l
JOIN members m ON l.member_id = m.member_id
JOIN copies c ON l.item_id = c.item_id
LEFT JOIN overdue_fines f ON f.loan_id = l.loan_id
WHERE c.item_type_id IN (1, 2, 3, 4) AND c.item_status_id IN (1, 2, 3, 4)
"""


def loan_history_all_loans(lib: Library) -> DataFrame:
    """The detailed history of every loan: one row per fine, or one unfined row.

    The name is the borrower's, taken from the loan. Fines are joined first and
    copies last, so that titles and authors are not shuffled again with each loan.
    """
    fines = lib.overdue_fines.select("loan_id", "overdue_fine")
    loans = lib.loans.select("loan_id", "member_id", "item_id", "date_taken_out", "due_date",
                             "date_returned")
    members = lib.members.select("member_id", C.full_name().alias("full_name"))
    return (loans.join(fines, "loan_id", "left").join(members, "member_id")
            .join(_described_copies(lib), "item_id").select(*_HISTORY_COLS))


MEMBER_LOAN_HISTORY_SQL = f"""
SELECT l.loan_id, c.item_title, {_TYPE_SQL} AS item_type, l.date_taken_out, l.due_date,
       l.date_returned
FROM loans l JOIN copies c ON l.item_id = c.item_id
WHERE l.member_id = 7 AND c.item_type_id IN (1, 2, 3, 4)
ORDER BY l.date_taken_out DESC
"""


def member_loan_history(lib: Library, member_id: int = BUSIEST_MEMBER) -> DataFrame:
    """A member's open and closed loans with the copy's title and type, latest first."""
    loans = lib.loans.where(F.col("member_id") == F.lit(member_id))
    copies = lib.copies.where(C.is_known("item_type_id", S.ITEM_TYPES)).select(
        "item_id", "item_title", C.type_name().alias("item_type"))
    return (loans.join(copies, "item_id")
            .select("loan_id", "item_title", "item_type", "date_taken_out", "due_date", "date_returned")
            .orderBy(F.col("date_taken_out").desc(), F.col("loan_id")))


# -- counts ------------------------------------------------------------------

COUNT_LOANS_ON_SQL = """
SELECT count(*)::BIGINT AS num_loans FROM loans WHERE date_taken_out = DATE '2024-06-14'
"""


def count_loans_on(lib: Library, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """Exactly one row: the number of loans taken out on ``day`` (0 when none)."""
    return (lib.loans.where(F.col("date_taken_out") == _date(day))
            .agg(F.count(F.lit(1)).cast("long").alias("num_loans")))


LOANS_BY_DATE_SQL = """
SELECT date_taken_out AS loan_date, count(*)::BIGINT AS total_loans FROM loans GROUP BY date_taken_out
"""


def loans_by_date(lib: Library, day: dt.date | str | None = None) -> DataFrame:
    """Loans taken out per date that has any; optionally only ``day``.

    Unlike :func:`count_loans_on`, a day without loans has no row.  The day
    filter is on the grouping key, so it reaches the Parquet scan.
    """
    loans = lib.loans
    out = loans.groupBy(F.col("date_taken_out").alias("loan_date")).agg(
        F.count(F.lit(1)).cast("long").alias("total_loans"))
    if day is not None:
        out = out.where(F.col("loan_date") == _date(day))
    return out


OPEN_LOAN_COUNTS_SQL = """
SELECT m.member_id, CAST(coalesce(o.n, 0) AS INTEGER) AS open_loans
FROM members m
LEFT JOIN (SELECT member_id, count(*) AS n FROM loans WHERE date_returned IS NULL GROUP BY member_id) o
  ON m.member_id = o.member_id
"""


def _open_counts(lib: Library) -> DataFrame:
    return (lib.loans.where(F.col("date_returned").isNull()).groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("_n")))


def open_loan_counts(lib: Library, member_ids: Iterable[int] | None = None) -> DataFrame:
    """Open loans per member; 0 for members with none.

    With ``member_ids``, one row per distinct id given instead, 0 for ids that
    hold no open loan or are unknown.
    """
    if member_ids is None:
        keys = lib.members.select("member_id")
    else:
        ids = sorted(set(int(i) for i in member_ids))
        keys = lib.spark.createDataFrame([(i,) for i in ids], "member_id bigint")
    return (keys.join(_open_counts(lib), "member_id", "left")
            .select("member_id", F.coalesce("_n", F.lit(0)).cast("int").alias("open_loans")))


AVAILABLE_COPY_COUNTS_SQL = """
SELECT t.item_type_id, CAST(coalesce(a.n, 0) AS INTEGER) AS available
FROM (VALUES (1), (2), (3), (4)) t(item_type_id)
LEFT JOIN (SELECT item_type_id, count(*) AS n FROM copies WHERE item_status_id = 1 GROUP BY item_type_id) a
  ON t.item_type_id = a.item_type_id
"""


def available_copy_counts(lib: Library, type_ids: Iterable[int] | None = None) -> DataFrame:
    """Available copies per item type: always the four type codes, or the ids given."""
    ids = sorted(S.ITEM_TYPES) if type_ids is None else sorted(set(int(i) for i in type_ids))
    keys = lib.spark.createDataFrame([(i,) for i in ids], "item_type_id int")
    counts = (lib.copies.where(F.col("item_status_id") == S.AVAILABLE).groupBy("item_type_id")
              .agg(F.count(F.lit(1)).alias("_n")))
    return (keys.join(counts, "item_type_id", "left")
            .select("item_type_id", F.coalesce("_n", F.lit(0)).cast("int").alias("available")))


def register_sql_functions(lib: Library) -> None:
    """Registers views of tables and reports, and two SQL functions over them.

    The views are ``loans``, ``copies``, ``loan_history`` (see
    :func:`loan_history_details`) and ``daily_loan_totals`` (:func:`loans_by_date`).

    ``open_loan_count(member_id)`` and ``available_item_count(item_type_id)``
    return the counts of :func:`open_loan_counts` and
    :func:`available_copy_counts` for one key, 0 when there is none.
    """
    spark: SparkSession = lib.spark
    lib.loans.createOrReplaceTempView("loans")
    lib.copies.createOrReplaceTempView("copies")
    loan_history_details(lib).createOrReplaceTempView("loan_history")
    loans_by_date(lib).createOrReplaceTempView("daily_loan_totals")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION open_loan_count(m BIGINT) RETURNS INT
        RETURN (SELECT CAST(count(*) AS INT) FROM loans WHERE member_id = m AND date_returned IS NULL)
    """)
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION available_item_count(t INT) RETURNS INT
        RETURN (SELECT CAST(count(*) AS INT) FROM copies WHERE item_type_id = t AND item_status_id = 1)
    """)


# -- archive -----------------------------------------------------------------

ARCHIVED_MEMBER_LOOKUP_SQL = """
SELECT member_id, first_name, last_name, address1, address2, post_code, dob, email, telephone,
       username, date_joined, date_left
FROM archived_members
WHERE member_id = (SELECT min(member_id) FROM archived_members)
"""

_ARCHIVE_COLS = [c for c in S.ARCHIVED_MEMBERS.fieldNames() if c != "password"]


def archived_member_lookup(lib: Library, member_id: int | None = None) -> DataFrame:
    """The archived record of a former member, password left out.

    Without ``member_id`` the smallest archived id is shown.
    """
    archive = lib.archived_members
    if member_id is not None:
        return archive.where(F.col("member_id") == F.lit(member_id)).select(*_ARCHIVE_COLS)
    first = archive.agg(F.min("member_id").alias("_first"))
    return archive.join(first, archive["member_id"] == first["_first"]).select(*_ARCHIVE_COLS)


# -- day-by-day desk planning ---------------------------------------------------

RANGE_START = dt.date(2024, 1, 1)
RANGE_END = dt.date(2024, 12, 31)

LOANS_PER_DAY_RANGE_SQL = """
WITH d AS (SELECT CAST(t.d AS DATE) AS loan_date
           FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT date_taken_out, count(*) AS n FROM loans
      WHERE date_taken_out BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1)
SELECT d.loan_date, CAST(coalesce(c.n, 0) AS BIGINT) AS total_loans
FROM d LEFT JOIN c ON c.date_taken_out = d.loan_date
"""


def loans_per_day_range(lib: Library, start: dt.date | str = RANGE_START,
                        end: dt.date | str = RANGE_END) -> DataFrame:
    """Loans taken out on each day from ``start`` to ``end`` (both included),
    with 0 for days without loans, so a period can be charted day by day.

    The loans are counted per day with the range filter on the scan; only
    the per-day counts, at most one row per day of the range, meet the
    calendar.
    """
    counts = (lib.loans.where(F.col("date_taken_out").between(_date(start), _date(end)))
              .groupBy(F.col("date_taken_out").alias("loan_date"))
              .agg(F.count(F.lit(1)).alias("n")))
    days = lib.spark.range(1).select(F.explode(F.sequence(_date(start), _date(end))).alias("loan_date"))
    return (days.join(counts, "loan_date", "left")
            .select("loan_date", F.coalesce("n", F.lit(0)).cast("long").alias("total_loans")))


COPIES_DUE_BACK_BY_DAY_SQL = f"""
SELECT l.due_date, {_TYPE_SQL} AS item_type, count(*)::BIGINT AS open_loans
FROM loans l JOIN copies c ON l.item_id = c.item_id
WHERE l.date_returned IS NULL AND l.due_date >= DATE '2025-01-01' AND l.due_date < DATE '2025-01-29'
  AND c.item_type_id IN (1, 2, 3, 4)
GROUP BY 1, 2
"""


def copies_due_back_by_day(lib: Library, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    """Open loans due back on each day of the ``days`` days from ``as_of``, per
    item type, to plan the shelving of returns.

    Loans already overdue are not listed (they have no day to plan for);
    loans of unknown copies or item types are left out, and days without
    returns due have no row.  The counting is partial per task before the
    shuffle, so a busy day or type never gathers its loans in one place.
    """
    first = _date(as_of)
    loans = lib.loans.where(F.col("date_returned").isNull() & (F.col("due_date") >= first)
                            & (F.col("due_date") < F.date_add(first, days)))
    copies = lib.copies.where(C.is_known("item_type_id", S.ITEM_TYPES)).select("item_id", "item_type_id")
    return (loans.join(copies, "item_id")
            .groupBy("due_date", "item_type_id").agg(F.count(F.lit(1)).alias("open_loans"))
            .select("due_date", C.type_name().alias("item_type"), "open_loans"))
