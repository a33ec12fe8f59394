"""Circulation and catalogue analytics over the whole loan history.

Every job is a scan plus partial (map-side) aggregation, so a very busy
member or copy never concentrates in one task; joins to members and copies
are on their keys.  Jobs whose result depends on time spans (utilisation,
loans out at month end) turn spans into events or bounded day lists instead
of joining loans against a calendar.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions import columns as C
from lendlake.plans.reports import DEFAULT_OVERDUE_AS_OF, _date, _ts
from lendlake.sources import schema as S
from lendlake.sources.tables import Library, dealt

STATE_DAY = dt.date(2025, 1, 1)
#: Days marked in one number; a long has room for one more bit and the sign.
CALENDAR_BITS = 62


def _titled_loans(lib: Library) -> DataFrame:
    """Loans of known copies with the normalised title key of the copy."""
    copies = lib.copies.select("item_id", C.norm("item_title").alias("title_key"),
                               C.norm("author").alias("author_key"))
    return lib.loans.join(copies, "item_id")


MONTHLY_CIRCULATION_BY_TYPE_SQL = """
SELECT CAST(date_trunc('month', l.date_taken_out) AS DATE) AS month, c.item_type_id,
       count(*)::BIGINT AS loans, count(DISTINCT l.member_id)::BIGINT AS borrowers,
       count(*) FILTER (WHERE l.date_returned > l.due_date)::BIGINT AS returned_late
FROM loans l LEFT JOIN copies c ON l.item_id = c.item_id
GROUP BY 1, 2
"""


def monthly_circulation_by_type(lib: Library) -> DataFrame:
    """Loans, distinct borrowers and late returns per month and item type.

    Loans are dealt by member and added up per member first, so a task holds a bounded number of borrowers.
    """
    copies = lib.copies.select("item_id", "item_type_id")
    typed = lib.loans.join(copies, "item_id", "left").select(
        "member_id", "item_type_id", C.month_start("date_taken_out").alias("month"),
        (F.col("date_returned") > F.col("due_date")).alias("late"))
    per_member = (dealt(typed, lib.loans.count(), "member_id").groupBy("month", "item_type_id", "member_id")
                  .agg(F.count(F.lit(1)).alias("loans"), F.count_if("late").alias("late")))
    return (per_member.groupBy("month", "item_type_id")
            .agg(F.sum("loans").alias("loans"), F.count("member_id").alias("borrowers"), F.sum("late").alias("returned_late")))


TOP_TITLES_BY_MONTH_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', l.date_taken_out) AS DATE) AS month,
         lower(rtrim(c.item_title)) AS title_key, lower(rtrim(c.author)) AS author_key,
         count(*)::BIGINT AS loans
  FROM loans l JOIN copies c ON l.item_id = c.item_id GROUP BY 1, 2, 3)
SELECT * FROM (
  SELECT month, title_key, author_key, loans,
         CAST(rank() OVER (PARTITION BY month ORDER BY loans DESC) AS INTEGER) AS rank FROM t)
WHERE rank <= 10
"""


def top_titles_by_month(lib: Library, top: int = 10) -> DataFrame:
    """The most borrowed titles of each month, all copies of a title together.

    Ties share a rank (1, 1, 3, ...), so a month may list more than ``top``.
    The ranking window runs per month over already-aggregated title counts.
    """
    per_title = (_titled_loans(lib)
                 .groupBy(C.month_start("date_taken_out").alias("month"), "title_key", "author_key")
                 .agg(F.count(F.lit(1)).alias("loans")))
    ranked = per_title.withColumn(
        "rank", F.rank().over(Window.partitionBy("month").orderBy(F.col("loans").desc())))
    return ranked.where(F.col("rank") <= top).select("month", "title_key", "author_key", "loans", "rank")


COPY_UTILISATION_SQL = """
WITH spans AS (
  SELECT item_id,
         greatest(date_taken_out, DATE '2024-01-01') AS s,
         least(coalesce(date_returned, DATE '2025-01-01'), DATE '2025-01-01') AS e
  FROM loans WHERE coalesce(date_returned, DATE '2025-01-01') > date_taken_out),
days AS (
  SELECT DISTINCT item_id, s + CAST(k AS INTEGER) AS d
  FROM spans, unnest(range(0, CAST(e - s AS BIGINT))) AS r(k) WHERE e > s),
per AS (SELECT item_id, count(*) AS n FROM days GROUP BY item_id)
SELECT c.item_id, CAST(coalesce(per.n, 0) AS INTEGER) AS days_on_loan,
       coalesce(per.n, 0) / 366.0 AS utilisation
FROM copies c LEFT JOIN per ON c.item_id = per.item_id
"""


def copy_utilisation(lib: Library, year: int = 2024) -> DataFrame:
    """Share of the days of ``year`` on which each copy was out on loan.

    A loan covers [date_taken_out, end), end being its return date or, while
    open, 1 January of the next year.  Each loan is clipped to the year and
    marks its days in a calendar of bits; the calendars of a copy are merged
    within each task first, so overlapping loans count once and a very busy
    copy is spread over many tasks.
    """
    start, stop = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    year_days = (stop - start).days
    end = F.coalesce("date_returned", F.lit(stop))
    spans = (lib.loans.where(end > F.col("date_taken_out"))
             .select("item_id",
                     F.datediff(F.greatest("date_taken_out", F.lit(start)), F.lit(start)).alias("s"),
                     F.datediff(F.least(end, F.lit(stop)), F.lit(start)).alias("e"))
             .where(F.col("e") > F.col("s")))
    words = range(0, year_days, CALENDAR_BITS)

    def days_before(day: str, first: int) -> str:
        return f"(shiftleft(1L, least(greatest({day} - {first}, 0), {CALENDAR_BITS})) - 1)"

    marked = [F.bit_or(F.expr(f"{days_before('e', w)} ^ {days_before('s', w)}")).alias(f"_{w}") for w in words]
    per_copy = (dealt(spans, lib.loans.count(), "item_id", "s").groupBy("item_id").agg(*marked)
                .select("item_id", sum((F.bit_count(f"_{w}") for w in words), F.lit(0)).alias("_n")))
    n = F.coalesce("_n", F.lit(0))
    return (lib.copies.select("item_id").join(per_copy, "item_id", "left")
            .select("item_id", n.cast("int").alias("days_on_loan"),
                    (n / F.lit(float(year_days))).alias("utilisation")))


MEMBER_ACTIVITY_SUMMARY_SQL = """
WITH l AS (
  SELECT member_id, count(*) AS total_loans,
         count(*) FILTER (WHERE date_returned IS NULL) AS open_loans,
         count(*) FILTER (WHERE date_returned IS NULL AND due_date < DATE '2025-01-01') AS overdue_open,
         count(*) FILTER (WHERE date_returned > due_date) AS late_returns,
         min(date_taken_out) AS first_loan, max(date_taken_out) AS last_loan
  FROM loans GROUP BY member_id),
f AS (SELECT member_id, sum(overdue_fine - amount_repaid) AS owed FROM overdue_fines GROUP BY member_id)
SELECT m.member_id, coalesce(l.total_loans, 0)::BIGINT AS total_loans,
       coalesce(l.open_loans, 0)::BIGINT AS open_loans, coalesce(l.overdue_open, 0)::BIGINT AS overdue_open,
       coalesce(l.late_returns, 0)::BIGINT AS late_returns, l.first_loan, l.last_loan,
       CAST(coalesce(f.owed, 0) AS DECIMAL(21,2)) AS owed
FROM members m LEFT JOIN l ON m.member_id = l.member_id LEFT JOIN f ON m.member_id = f.member_id
"""


def member_activity_summary(lib: Library, as_of: dt.date | str = STATE_DAY) -> DataFrame:
    """A borrowing profile per member: totals, open, overdue, late, first and last loan, owed."""
    day = _date(as_of)
    open_ = F.col("date_returned").isNull()
    loans = lib.loans.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.count(F.when(open_, 1)).alias("open_loans"),
        F.count(F.when(open_ & (F.col("due_date") < day), 1)).alias("overdue_open"),
        F.count(F.when(F.col("date_returned") > F.col("due_date"), 1)).alias("late_returns"),
        F.min("date_taken_out").alias("first_loan"),
        F.max("date_taken_out").alias("last_loan"))
    owed = lib.overdue_fines.groupBy("member_id").agg(
        F.sum(F.col("overdue_fine") - F.col("amount_repaid")).alias("_owed"))
    zero = F.lit(0).cast("long")
    return (lib.members.select("member_id").join(loans, "member_id", "left").join(owed, "member_id", "left")
            .select("member_id",
                    *[F.coalesce(c, zero).alias(c) for c in
                      ("total_loans", "open_loans", "overdue_open", "late_returns")],
                    "first_loan", "last_loan",
                    F.coalesce("_owed", F.lit(Decimal("0.00"))).cast("decimal(21,2)").alias("owed")))


LATE_RETURN_RATE_BY_TYPE_SQL = """
SELECT c.item_type_id, count(*)::BIGINT AS returned,
       count(*) FILTER (WHERE l.date_returned > l.due_date)::BIGINT AS late,
       (count(*) FILTER (WHERE l.date_returned > l.due_date))::DOUBLE / count(*) AS late_rate,
       avg(CASE WHEN l.date_returned > l.due_date THEN l.date_returned - l.due_date END)::DOUBLE AS avg_days_late
FROM loans l LEFT JOIN copies c ON l.item_id = c.item_id
WHERE l.date_returned IS NOT NULL
GROUP BY c.item_type_id
"""


def late_return_rate_by_type(lib: Library) -> DataFrame:
    """How often and how late returned loans of each item type came back."""
    late = F.col("date_returned") > F.col("due_date")
    return (lib.loans.where(F.col("date_returned").isNotNull())
            .join(lib.copies.select("item_id", "item_type_id"), "item_id", "left")
            .groupBy("item_type_id")
            .agg(F.count(F.lit(1)).alias("returned"), F.count(F.when(late, 1)).alias("late"),
                 F.avg(F.when(late, C.days_between("due_date", "date_returned"))).alias("avg_days_late"))
            .select("item_type_id", "returned", "late",
                    (F.col("late") / F.col("returned")).alias("late_rate"), "avg_days_late"))


_LATE_BUCKETS = (("1-7", 1, 7), ("8-14", 8, 14), ("15-28", 15, 28), ("29-90", 29, 90), ("91+", 91, None))

LATE_DAYS_HISTOGRAM_SQL = """
WITH late AS (SELECT date_returned - due_date AS d FROM loans WHERE date_returned > due_date),
b AS (SELECT * FROM (VALUES ('1-7', 1, 7), ('8-14', 8, 14), ('15-28', 15, 28), ('29-90', 29, 90),
                            ('91+', 91, 1000000000)) v(bucket, lo, hi))
SELECT b.bucket, count(late.d)::BIGINT AS loans,
       count(late.d)::DOUBLE / nullif((SELECT count(*) FROM late), 0) AS share
FROM b LEFT JOIN late ON late.d BETWEEN b.lo AND b.hi
GROUP BY b.bucket
"""


def _stack(labels: list[str], values: list[str], label_col: str, value_cols: list[str]) -> str:
    """SQL ``stack`` turning one row of per-bucket columns into one row per bucket."""
    width = len(value_cols)
    parts = []
    for i, label in enumerate(labels):
        parts.append(f"'{label}'")
        parts.extend(values[i * width:(i + 1) * width])
    return f"stack({len(labels)}, {', '.join(parts)}) AS ({label_col}, {', '.join(value_cols)})"


def late_days_histogram(lib: Library) -> DataFrame:
    """Late returns by days late in five fixed buckets; always five rows.

    One scan with one conditional count per bucket, then the single row is
    turned into five.
    """
    days = C.days_between("due_date", "date_returned")
    late = lib.loans.where(F.col("date_returned") > F.col("due_date")).select(days.alias("d"))
    aggs = []
    for i, (_, lo, hi) in enumerate(_LATE_BUCKETS):
        cond = (F.col("d") >= lo) if hi is None else F.col("d").between(lo, hi)
        aggs.append(F.count(F.when(cond, 1)).alias(f"b{i}"))
    one = late.agg(*aggs, F.count(F.lit(1)).alias("total"))
    rows = one.selectExpr(_stack([b[0] for b in _LATE_BUCKETS],
                                 [f"b{i}" for i in range(len(_LATE_BUCKETS))], "bucket", ["loans"]),
                          "total")
    return rows.select("bucket", F.col("loans").cast("long").alias("loans"),
                       F.when(F.col("total") > 0, F.col("loans") / F.col("total")).alias("share"))


COPY_STATUS_CONFLICTS_SQL = """
WITH o AS (SELECT c.item_id, c.item_status_id,
                  (SELECT count(*) FROM loans l WHERE l.item_id = c.item_id AND l.date_returned IS NULL)::BIGINT AS open_loans
           FROM copies c)
SELECT item_id, item_status_id, open_loans, 'available_but_lent' AS conflict FROM o WHERE item_status_id = 1 AND open_loans >= 1
UNION ALL SELECT item_id, item_status_id, open_loans, 'lent_without_loan' FROM o WHERE item_status_id = 2 AND open_loans = 0
UNION ALL SELECT item_id, item_status_id, open_loans, 'several_open_loans' FROM o WHERE open_loans >= 2
"""


def copy_status_conflicts(lib: Library) -> DataFrame:
    """Copies whose stored status disagrees with their open loans, one row per conflict."""
    open_counts = (lib.loans.where(F.col("date_returned").isNull()).groupBy("item_id")
                   .agg(F.count(F.lit(1)).alias("_n")))
    with_counts = (lib.copies.select("item_id", "item_status_id").join(open_counts, "item_id", "left")
                   .withColumn("open_loans", F.coalesce("_n", F.lit(0)).cast("long")))
    n, st = F.col("open_loans"), F.col("item_status_id")
    conflicts = F.array_compact(F.array(
        F.when((st == S.AVAILABLE) & (n >= 1), F.lit("available_but_lent")),
        F.when((st == S.ON_LOAN) & (n == 0), F.lit("lent_without_loan")),
        F.when(n >= 2, F.lit("several_open_loans"))))
    return with_counts.select("item_id", "item_status_id", "open_loans",
                              F.explode(conflicts).alias("conflict"))


LOANS_AFTER_DEPARTURE_SQL = """
SELECT l.loan_id, l.member_id, m.date_left, l.date_taken_out
FROM loans l JOIN members m ON l.member_id = m.member_id
WHERE m.date_left IS NOT NULL AND m.date_left < l.date_taken_out
"""


def loans_after_departure(lib: Library) -> DataFrame:
    """Loans taken out after the borrower's recorded leaving date."""
    left = lib.members.where(F.col("date_left").isNotNull()).select("member_id", "date_left")
    return (lib.loans.join(left, "member_id").where(F.col("date_left") < F.col("date_taken_out"))
            .select("loan_id", "member_id", "date_left", "date_taken_out"))


DORMANT_MEMBERS_SQL = """
WITH last AS (SELECT member_id, max(date_taken_out) AS last_loan FROM loans GROUP BY member_id)
SELECT m.member_id, last.last_loan, CAST(DATE '2025-01-01' - last.last_loan AS INTEGER) AS days_since
FROM members m LEFT JOIN last ON m.member_id = last.member_id
WHERE m.date_left IS NULL AND (last.last_loan IS NULL OR last.last_loan < DATE '2025-01-01' - 365)
"""


def dormant_members(lib: Library, as_of: dt.date | str = STATE_DAY, days: int = 365) -> DataFrame:
    """Current members with no loan taken out in the ``days`` before ``as_of``, or none ever."""
    day = _date(as_of)
    last = lib.loans.groupBy("member_id").agg(F.max("date_taken_out").alias("last_loan"))
    return (lib.members.where(F.col("date_left").isNull()).select("member_id")
            .join(last, "member_id", "left")
            .where(F.col("last_loan").isNull() | (F.col("last_loan") < F.date_sub(day, days)))
            .select("member_id", "last_loan", F.datediff(day, "last_loan").alias("days_since")))


COLLECTION_PROFILE_SQL = """
SELECT item_type_id, item_status_id, CAST(floor(year_of_publication / 10) * 10 AS INTEGER) AS decade,
       count(*)::BIGINT AS copies,
       count(DISTINCT (lower(rtrim(item_title)), lower(rtrim(author))))::BIGINT AS titles
FROM copies GROUP BY 1, 2, 3
"""


def collection_profile(lib: Library) -> DataFrame:
    """Copies and distinct titles per item type, status and decade of publication."""
    decade = (F.floor(F.col("year_of_publication") / 10) * 10).cast("int")
    return (lib.copies.groupBy("item_type_id", "item_status_id", decade.alias("decade"))
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct(C.norm("item_title"), C.norm("author")).alias("titles")))


LOST_COPIES_WITH_OPEN_LOANS_SQL = """
SELECT c.item_id, c.item_title, l.loan_id, l.member_id, l.date_taken_out, l.due_date
FROM loans l JOIN copies c ON l.item_id = c.item_id
WHERE l.date_returned IS NULL AND c.item_status_id = 4
"""


def lost_copies_with_open_loans(lib: Library) -> DataFrame:
    """Open loans of copies recorded as lost or removed, with the borrower."""
    lost = lib.copies.where(F.col("item_status_id") == S.LOST).select("item_id", "item_title")
    return (lib.loans.where(F.col("date_returned").isNull()).join(lost, "item_id")
            .select("item_id", "item_title", "loan_id", "member_id", "date_taken_out", "due_date"))


OVERDUE_NOTICES_SQL = """
SELECT m.member_id, lower(trim(m.email)) AS email,
       concat(coalesce(m.first_name, ''), ' ', coalesce(m.last_name, '')) AS full_name,
       count(*)::BIGINT AS overdue,
       CAST(sum((DATE '2025-01-01' - l.due_date) * 0.1) AS DECIMAL(22,1)) AS accrued_fee,
       min(l.due_date) AS oldest_due
FROM loans l
JOIN members m ON l.member_id = m.member_id
JOIN copies c ON l.item_id = c.item_id
WHERE l.date_returned IS NULL AND TIMESTAMP '2025-01-01 12:00:00' > CAST(l.due_date AS TIMESTAMP)
  AND c.item_type_id IN (1, 2, 3, 4) AND m.email IS NOT NULL AND m.email LIKE '%_@_%._%'
GROUP BY m.member_id, m.email, m.first_name, m.last_name
"""


def overdue_notices(lib: Library, as_of: dt.datetime | str = DEFAULT_OVERDUE_AS_OF) -> DataFrame:
    """One reminder per member with overdue loans and a usable email.

    Overdue loans are those of the overdue list at ``as_of``; the loans are
    aggregated per member before the member's contact details are joined.
    """
    moment = _ts(as_of)
    known_copies = lib.copies.where(C.is_known("item_type_id", S.ITEM_TYPES)).select("item_id")
    overdue = (lib.loans.where(F.col("date_returned").isNull()
                               & (moment > F.col("due_date").cast(T.TimestampNTZType())))
               .join(known_copies, "item_id", "left_semi"))
    per_member = overdue.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("overdue"),
        F.sum(C.days_between("due_date", F.to_date(moment)) * F.lit(Decimal("0.1"))).alias("_fee"),
        F.min("due_date").alias("oldest_due"))
    members = lib.members.where(C.email_ok("email")).select(
        "member_id", F.lower(F.trim("email")).alias("email"), C.full_name().alias("full_name"))
    return (per_member.join(members, "member_id")
            .select("member_id", "email", "full_name", "overdue",
                    F.col("_fee").cast("decimal(22,1)").alias("accrued_fee"), "oldest_due"))


DUPLICATE_CATALOGUE_TITLES_SQL = """
SELECT lower(rtrim(item_title)) AS title_key, lower(rtrim(author)) AS author_key,
       count(*)::BIGINT AS copies, count(DISTINCT (item_title, author))::BIGINT AS spellings
FROM copies GROUP BY 1, 2 HAVING count(DISTINCT (item_title, author)) >= 2
"""


def duplicate_catalogue_titles(lib: Library) -> DataFrame:
    """Titles catalogued under several spellings that compare equal."""
    return (lib.copies.groupBy(C.norm("item_title").alias("title_key"), C.norm("author").alias("author_key"))
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("item_title", "author").alias("spellings"))
            .where(F.col("spellings") >= 2))


TITLE_DEMAND_VS_COPIES_SQL = """
WITH c AS (SELECT item_id, item_status_id, lower(rtrim(item_title)) AS title_key,
                  lower(rtrim(author)) AS author_key FROM copies),
d AS (SELECT c.title_key, c.author_key, count(*) AS loans FROM loans l JOIN c ON l.item_id = c.item_id
      WHERE l.date_taken_out >= DATE '2025-01-01' - 90 AND l.date_taken_out < DATE '2025-01-01'
      GROUP BY 1, 2),
h AS (SELECT title_key, author_key, count(*) FILTER (WHERE item_status_id <> 4) AS held FROM c GROUP BY 1, 2)
SELECT d.title_key, d.author_key, d.loans::BIGINT AS loans, h.held::BIGINT AS copies_held,
       CASE WHEN h.held > 0 THEN d.loans::DOUBLE / h.held END AS loans_per_copy
FROM d JOIN h ON d.title_key = h.title_key AND d.author_key = h.author_key
"""


def title_demand_vs_copies(lib: Library, as_of: dt.date | str = STATE_DAY, days: int = 90) -> DataFrame:
    """Recent loans per copy still held, per title."""
    day = _date(as_of)
    recent = (_titled_loans(lib)
              .where((F.col("date_taken_out") >= F.date_sub(day, days)) & (F.col("date_taken_out") < day))
              .groupBy("title_key", "author_key").agg(F.count(F.lit(1)).alias("loans")))
    held = (lib.copies.groupBy(C.norm("item_title").alias("title_key"), C.norm("author").alias("author_key"))
            .agg(F.count(F.when(F.col("item_status_id") != S.LOST, 1)).alias("copies_held")))
    return (recent.join(held, ["title_key", "author_key"])
            .select("title_key", "author_key", "loans", "copies_held",
                    F.when(F.col("copies_held") > 0, F.col("loans") / F.col("copies_held"))
                    .alias("loans_per_copy")))


_AGE_BANDS = (("0-12", 0, 12), ("13-17", 13, 17), ("18-25", 18, 25), ("26-40", 26, 40),
              ("41-64", 41, 64), ("65+", 65, None))

BORROWING_BY_AGE_BAND_SQL = """
WITH a AS (
  SELECT l.member_id,
         year(l.date_taken_out) - year(m.dob)
           - CASE WHEN month(l.date_taken_out) < month(m.dob)
                    OR (month(l.date_taken_out) = month(m.dob) AND day(l.date_taken_out) < day(m.dob))
                  THEN 1 ELSE 0 END AS age
  FROM loans l JOIN members m ON l.member_id = m.member_id)
SELECT CASE WHEN age < 0 THEN 'invalid' WHEN age <= 12 THEN '0-12' WHEN age <= 17 THEN '13-17'
            WHEN age <= 25 THEN '18-25' WHEN age <= 40 THEN '26-40' WHEN age <= 64 THEN '41-64'
            ELSE '65+' END AS band,
       count(*)::BIGINT AS loans, count(DISTINCT member_id)::BIGINT AS borrowers
FROM a GROUP BY 1
"""


def borrowing_by_age_band(lib: Library) -> DataFrame:
    """Loans and distinct borrowers by the borrower's age on the day of the loan."""
    members = lib.members.select("member_id", "dob")
    age = C.age_years("dob", "date_taken_out")
    band = F.when(age < 0, F.lit("invalid"))
    for label, _, hi in _AGE_BANDS:
        band = band.when(age <= hi, F.lit(label)) if hi is not None else band.otherwise(F.lit(label))
    return (lib.loans.join(members, "member_id").groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("loans"), F.countDistinct("member_id").alias("borrowers")))


JOIN_COHORT_ACTIVITY_SQL = """
WITH m AS (SELECT member_id, year(date_joined) AS cohort FROM members),
s AS (SELECT cohort, count(*) AS cohort_size FROM m GROUP BY cohort),
a AS (SELECT m.cohort, year(l.date_taken_out) AS loan_year, count(DISTINCT l.member_id) AS active
      FROM loans l JOIN m ON l.member_id = m.member_id GROUP BY 1, 2)
SELECT CAST(a.cohort AS INTEGER) AS cohort, CAST(a.loan_year AS INTEGER) AS loan_year,
       s.cohort_size::BIGINT AS cohort_size, a.active::BIGINT AS active,
       a.active::DOUBLE / s.cohort_size AS share
FROM a JOIN s ON a.cohort = s.cohort
"""


def join_cohort_activity(lib: Library) -> DataFrame:
    """For each joining-year cohort, how many members borrowed in each loan year.

    Loans are dealt by member and reduced to the years in which each borrowed before members are joined.
    """
    members = lib.members.select("member_id", F.year("date_joined").alias("cohort"))
    sizes = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    years = lib.loans.select("member_id", F.year("date_taken_out").alias("loan_year"))
    active = (dealt(years, lib.loans.count(), "member_id").distinct().join(members.distinct(), "member_id")
              .groupBy("cohort", "loan_year").agg(F.count(F.lit(1)).alias("active")))
    return (active.join(sizes, "cohort")
            .select("cohort", "loan_year", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("share")))


WEEKDAY_LOAN_PROFILE_SQL = """
WITH w AS (SELECT CAST(year(date_taken_out) AS INTEGER) AS year, CAST(isodow(date_taken_out) AS INTEGER) AS weekday,
                  count(*)::BIGINT AS loans FROM loans GROUP BY 1, 2)
SELECT year, weekday, loans, loans::DOUBLE / sum(loans) OVER (PARTITION BY year) AS share FROM w
"""


def weekday_loan_profile(lib: Library) -> DataFrame:
    """Loans by ISO weekday (1 Monday .. 7 Sunday) and year, with the share of the year."""
    per = (lib.loans.groupBy(F.year("date_taken_out").alias("year"),
                             (F.weekday("date_taken_out") + 1).alias("weekday"))
           .agg(F.count(F.lit(1)).alias("loans")))
    return per.withColumn("share", F.col("loans") / F.sum("loans").over(Window.partitionBy("year")))


MEMBERS_SHARING_CONTACTS_SQL = """
WITH c AS (
  SELECT 'telephone' AS kind, replace(telephone, ' ', '') AS contact, member_id FROM members
  WHERE telephone IS NOT NULL
  UNION ALL
  SELECT 'address', lower(trim(address1)) || '|' || upper(replace(post_code, ' ', '')), member_id
  FROM members WHERE post_code IS NOT NULL AND address1 IS NOT NULL)
SELECT kind, contact, count(*)::BIGINT AS holders, list_sort(list(member_id)) AS member_ids
FROM c GROUP BY kind, contact HAVING count(*) >= 2
"""


def contact_keys(members: DataFrame) -> DataFrame:
    """(kind, contact, member_id) for each member's telephone and postal address."""
    tel = (members.where(F.col("telephone").isNotNull())
           .select(F.lit("telephone").alias("kind"),
                   F.regexp_replace("telephone", " ", "").alias("contact"), "member_id"))
    addr = (members.where(F.col("post_code").isNotNull() & F.col("address1").isNotNull())
            .select(F.lit("address").alias("kind"),
                    F.concat(F.lower(F.trim("address1")), F.lit("|"),
                             F.upper(F.regexp_replace("post_code", " ", ""))).alias("contact"),
                    "member_id"))
    return tel.unionByName(addr)


def members_sharing_contacts(lib: Library) -> DataFrame:
    """Telephone numbers and postal addresses held by two or more members."""
    return (contact_keys(lib.members).groupBy("kind", "contact")
            .agg(F.count(F.lit(1)).alias("holders"),
                 F.array_sort(F.collect_list("member_id")).alias("member_ids"))
            .where(F.col("holders") >= 2))


OPEN_LOANS_MONTH_END_SQL = """
WITH m AS (SELECT CAST(last_day(DATE '2020-01-01' + INTERVAL (k) MONTH) AS DATE) AS month_end
           FROM range(0, 60) r(k))
SELECT m.month_end,
       count(l.loan_id)::BIGINT AS out,
       count(l.loan_id) FILTER (WHERE l.due_date < m.month_end)::BIGINT AS overdue
FROM m LEFT JOIN loans l
  ON l.date_taken_out <= m.month_end AND (l.date_returned IS NULL OR l.date_returned > m.month_end)
 AND (l.date_returned IS NULL OR l.date_returned >= l.date_taken_out)
GROUP BY m.month_end
"""


def open_loans_month_end(lib: Library, first: dt.date = dt.date(2020, 1, 1),
                         last: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Loans out, and overdue, at the end of each month from ``first`` to ``last``.

    Each loan becomes two events on the month-end calendar (out from the first
    month end on or after it was taken, back from the first month end on or
    after its return), likewise for being overdue.  The events are counted per
    month (one partial aggregate over all loans) and a running sum over the
    few calendar rows gives the counts, so no loan is joined against the
    calendar.
    """
    months = (last.year - first.year) * 12 + last.month - first.month + 1

    def idx(d):
        return (F.year(d) - first.year) * 12 + F.month(d) - first.month

    loans = lib.loans.where(F.col("date_returned").isNull()
                            | (F.col("date_returned") >= F.col("date_taken_out")))
    never = F.lit(months)
    s = F.greatest(idx("date_taken_out"), F.lit(0))
    e = F.least(F.coalesce(idx("date_returned"), never), never)
    due_next = idx("due_date") + F.when(F.col("due_date") == F.last_day("due_date"), 1).otherwise(0)
    o = F.greatest(s, due_next)
    spans = loans.select(s.alias("s"), e.alias("e"), o.alias("o"))
    out_ev = spans.where(F.col("e") > F.col("s"))
    ov_ev = spans.where(F.col("e") > F.col("o"))
    events = (out_ev.select(F.col("s").alias("k"), F.lit(1).alias("d_out"), F.lit(0).alias("d_over"))
              .unionByName(out_ev.select(F.col("e").alias("k"), F.lit(-1).alias("d_out"), F.lit(0).alias("d_over")))
              .unionByName(ov_ev.select(F.col("o").alias("k"), F.lit(0).alias("d_out"), F.lit(1).alias("d_over")))
              .unionByName(ov_ev.select(F.col("e").alias("k"), F.lit(0).alias("d_out"), F.lit(-1).alias("d_over")))
              .where(F.col("k") < months)
              .groupBy("k").agg(F.sum("d_out").alias("d_out"), F.sum("d_over").alias("d_over")))
    calendar = lib.spark.range(months).select(F.col("id").cast("int").alias("k"))
    upto = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(events, "k", "left")
            .select(F.last_day(F.add_months(F.lit(first), F.col("k"))).alias("month_end"),
                    F.coalesce(F.sum("d_out").over(upto), F.lit(0)).cast("long").alias("out"),
                    F.coalesce(F.sum("d_over").over(upto), F.lit(0)).cast("long").alias("overdue")))


WEEDING_CANDIDATES_SQL = """
WITH last AS (SELECT item_id, max(date_taken_out) AS last_loan FROM loans GROUP BY item_id)
SELECT c.item_id, c.item_title, c.author, c.date_added, last.last_loan
FROM copies c LEFT JOIN last ON c.item_id = last.item_id
WHERE c.item_status_id = 1 AND c.date_added < DATE '2022-01-01'
  AND (last.last_loan IS NULL OR last.last_loan < DATE '2022-01-01')
"""


def weeding_candidates(lib: Library, as_of: dt.date | str = STATE_DAY, years: int = 3) -> DataFrame:
    """Available copies added and last lent before ``as_of`` minus ``years``."""
    cutoff = F.add_months(_date(as_of), -12 * years)
    last = lib.loans.groupBy("item_id").agg(F.max("date_taken_out").alias("last_loan"))
    return (lib.copies.where((F.col("item_status_id") == S.AVAILABLE) & (F.col("date_added") < cutoff))
            .join(last, "item_id", "left")
            .where(F.col("last_loan").isNull() | (F.col("last_loan") < cutoff))
            .select("item_id", "item_title", "author", "date_added", "last_loan"))
