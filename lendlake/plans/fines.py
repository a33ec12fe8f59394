"""Fines and the repayments ledger: statements, audits, fee passes and rebuilds.

Money stays decimal throughout.  "Latest payment" means the greatest
(repayment_date, repayment_id), picked with ``max_by`` over a struct, which
is a partial aggregate and needs no per-fine sort.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions import columns as C
from lendlake.operators.ordering import assign_ids
from lendlake.plans.reports import _date
from lendlake.plans.trends import STATE_DAY, _stack
from lendlake.sources import schema as S
from lendlake.sources.tables import Library

ZERO = Decimal("0.00")


MEMBER_FINE_STATEMENT_SQL = """
WITH f AS (SELECT member_id, count(*)::BIGINT AS fines,
                  CAST(sum(overdue_fine) AS DECIMAL(20,2)) AS total_fined,
                  CAST(sum(amount_repaid) AS DECIMAL(20,2)) AS total_repaid,
                  CAST(sum(overdue_fine - amount_repaid) AS DECIMAL(21,2)) AS total_owed
           FROM overdue_fines GROUP BY member_id),
p AS (SELECT f.member_id, max(r.repayment_date) AS last_payment_date
      FROM repayments r JOIN overdue_fines f ON r.overdue_fine_id = f.overdue_fine_id GROUP BY f.member_id)
SELECT f.*, p.last_payment_date FROM f LEFT JOIN p ON f.member_id = p.member_id
"""


def member_fine_statement(lib: Library) -> DataFrame:
    """Per member named on fines: count, fined, repaid, owed, last payment date."""
    fines = lib.overdue_fines
    totals = fines.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("fines"),
        F.sum("overdue_fine").cast("decimal(20,2)").alias("total_fined"),
        F.sum("amount_repaid").cast("decimal(20,2)").alias("total_repaid"),
        F.sum(F.col("overdue_fine") - F.col("amount_repaid")).cast("decimal(21,2)").alias("total_owed"))
    paid = (lib.repayments.select("overdue_fine_id", "repayment_date")
            .join(fines.select("overdue_fine_id", "member_id"), "overdue_fine_id")
            .groupBy("member_id").agg(F.max("repayment_date").alias("last_payment_date")))
    return totals.join(paid, "member_id", "left")


_AGE_BUCKETS = ("0-30", "31-90", "91-365", "366+", "unknown")

OUTSTANDING_FINES_AGING_SQL = """
WITH f AS (
  SELECT f.overdue_fine - f.amount_repaid AS owed,
         CASE WHEN l.date_returned IS NULL THEN 'unknown'
              WHEN DATE '2025-01-01' - l.date_returned <= 30 THEN '0-30'
              WHEN DATE '2025-01-01' - l.date_returned <= 90 THEN '31-90'
              WHEN DATE '2025-01-01' - l.date_returned <= 365 THEN '91-365'
              ELSE '366+' END AS bucket
  FROM overdue_fines f LEFT JOIN loans l ON f.loan_id = l.loan_id
  WHERE f.overdue_fine - f.amount_repaid > 0),
b AS (SELECT * FROM (VALUES ('0-30'), ('31-90'), ('91-365'), ('366+'), ('unknown')) v(bucket))
SELECT b.bucket, count(f.owed)::BIGINT AS fines, CAST(coalesce(sum(f.owed), 0) AS DECIMAL(21,2)) AS owed
FROM b LEFT JOIN f ON b.bucket = f.bucket GROUP BY b.bucket
"""


def outstanding_fines_aging(lib: Library, as_of: dt.date | str = STATE_DAY) -> DataFrame:
    """Money still owed on fines, by days since the loan was returned; always five rows."""
    day = _date(as_of)
    owed = F.col("overdue_fine") - F.col("amount_repaid")
    fines = (lib.overdue_fines.where(owed > 0).select("loan_id", owed.alias("owed"))
             .join(lib.loans.select("loan_id", "date_returned"), "loan_id", "left"))
    age = F.datediff(day, "date_returned")
    bucket = (F.when(F.col("date_returned").isNull(), "unknown").when(age <= 30, "0-30")
              .when(age <= 90, "31-90").when(age <= 365, "91-365").otherwise("366+"))
    tagged = fines.select(bucket.alias("b"), "owed")
    aggs = []
    for i, name in enumerate(_AGE_BUCKETS):
        hit = F.col("b") == name
        aggs += [F.count(F.when(hit, 1)).alias(f"n{i}"),
                 F.coalesce(F.sum(F.when(hit, F.col("owed"))), F.lit(ZERO)).cast("decimal(21,2)").alias(f"s{i}")]
    one = tagged.agg(*aggs)
    values = [v for i in range(len(_AGE_BUCKETS)) for v in (f"n{i}", f"s{i}")]
    return one.selectExpr(_stack(list(_AGE_BUCKETS), values, "bucket", ["fines", "owed"])) \
        .select("bucket", F.col("fines").cast("long"), F.col("owed").cast("decimal(21,2)"))


REPEAT_FINES_SQL = """
SELECT loan_id, count(*)::BIGINT AS fines, CAST(sum(overdue_fine) AS DECIMAL(20,2)) AS total_fined,
       min(overdue_fine) = max(overdue_fine) AS same_amount, list_sort(list(overdue_fine_id)) AS fine_ids
FROM overdue_fines GROUP BY loan_id HAVING count(*) >= 2
"""


def repeat_fines(lib: Library) -> DataFrame:
    """Loans that carry more than one fine."""
    return (lib.overdue_fines.groupBy("loan_id")
            .agg(F.count(F.lit(1)).alias("fines"),
                 F.sum("overdue_fine").cast("decimal(20,2)").alias("total_fined"),
                 (F.min("overdue_fine") == F.max("overdue_fine")).alias("same_amount"),
                 F.array_sort(F.collect_list("overdue_fine_id")).alias("fine_ids"))
            .where(F.col("fines") >= 2))


OVERPAID_FINES_SQL = """
SELECT overdue_fine_id, member_id, overdue_fine, amount_repaid,
       CAST(amount_repaid - overdue_fine AS DECIMAL(11,2)) AS overpaid
FROM overdue_fines WHERE amount_repaid > overdue_fine
"""


def overpaid_fines(lib: Library) -> DataFrame:
    """Fines whose recorded repayment exceeds the fine."""
    return (lib.overdue_fines.where(F.col("amount_repaid") > F.col("overdue_fine"))
            .select("overdue_fine_id", "member_id", "overdue_fine", "amount_repaid",
                    (F.col("amount_repaid") - F.col("overdue_fine")).cast("decimal(11,2)").alias("overpaid")))


CROSS_MEMBER_REPAYMENTS_SQL = """
SELECT r.repayment_id, r.member_id AS payer_id, f.member_id AS fine_member_id, r.overdue_fine_id,
       r.amount_repaid, r.repayment_date
FROM repayments r JOIN overdue_fines f ON r.overdue_fine_id = f.overdue_fine_id
WHERE r.member_id <> f.member_id
"""


def cross_member_repayments(lib: Library) -> DataFrame:
    """Ledger payments by a member other than the one the fine names."""
    fines = lib.overdue_fines.select("overdue_fine_id", F.col("member_id").alias("fine_member_id"))
    return (lib.repayments.join(fines, "overdue_fine_id")
            .where(F.col("member_id") != F.col("fine_member_id"))
            .select("repayment_id", F.col("member_id").alias("payer_id"), "fine_member_id",
                    "overdue_fine_id", "amount_repaid", "repayment_date"))


REPAYMENTS_BEFORE_RETURN_SQL = """
SELECT r.repayment_id, r.overdue_fine_id, f.loan_id, r.repayment_date, l.date_returned
FROM repayments r JOIN overdue_fines f ON r.overdue_fine_id = f.overdue_fine_id
JOIN loans l ON f.loan_id = l.loan_id
WHERE l.date_returned IS NULL OR r.repayment_date < l.date_returned
"""


def repayments_before_return(lib: Library) -> DataFrame:
    """Ledger payments dated before the fined loan came back, or while it is open."""
    fines = lib.overdue_fines.select("overdue_fine_id", "loan_id")
    loans = lib.loans.select("loan_id", "date_returned")
    return (lib.repayments.select("repayment_id", "overdue_fine_id", "repayment_date")
            .join(fines, "overdue_fine_id").join(loans, "loan_id")
            .where(F.col("date_returned").isNull() | (F.col("repayment_date") < F.col("date_returned")))
            .select("repayment_id", "overdue_fine_id", "loan_id", "repayment_date", "date_returned"))


FEE_INCOME_BY_METHOD_MONTH_SQL = """
SELECT CAST(date_trunc('month', repayment_date) AS DATE) AS month,
       CASE repayment_method_id WHEN 1 THEN 'Cash' WHEN 2 THEN 'Card' ELSE 'unknown' END AS method,
       count(*)::BIGINT AS payments, CAST(sum(amount_repaid) AS DECIMAL(20,2)) AS amount
FROM repayments GROUP BY 1, 2
"""


def fee_income_by_method_month(lib: Library) -> DataFrame:
    """Money taken for fines per month and payment method."""
    method = F.coalesce(C.method_name("repayment_method_id"), F.lit("unknown"))
    return (lib.repayments.groupBy(C.month_start("repayment_date").alias("month"), method.alias("method"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("amount_repaid").cast("decimal(20,2)").alias("amount")))


# -- fee passes --------------------------------------------------------------

ASSESS_LATE_FEES_SQL = """
SELECT loan_id,
       CASE WHEN date_returned > due_date AND (date_returned - due_date) * 0.10 <= 999.99
            THEN CAST((date_returned - due_date) * 0.10 AS DECIMAL(5,2)) ELSE overdue_fee END AS overdue_fee
FROM loans
"""


def with_late_fees(loans: DataFrame) -> DataFrame:
    """Loans with the fee of every late return recomputed at 0.10 a day.

    A fee that would not fit the loan's decimal(5,2) column keeps the stored
    value, as do loans returned on time, still open, or never charged.
    """
    late = F.col("date_returned") > F.col("due_date")
    fee = C.loan_fee(C.days_between("due_date", "date_returned"))
    return loans.withColumn("overdue_fee", F.when(late & fee.isNotNull(), fee).otherwise(F.col("overdue_fee")))


def assess_late_fees(lib: Library) -> DataFrame:
    """loan_id and the recomputed late fee of every loan."""
    return with_late_fees(lib.loans).select("loan_id", "overdue_fee")


def new_fine(days: F.Column) -> F.Column:
    """Amount of a new fine for ``days`` late, decimal(10,2)."""
    return C.fee_for_days(days).cast(S.MONEY)


BACKFILL_MISSING_FINES_SQL = """
WITH q AS (
  SELECT l.loan_id, l.member_id, CAST((l.date_returned - l.due_date) * 0.10 AS DECIMAL(10,2)) AS fine
  FROM loans l
  WHERE l.date_returned > l.due_date AND l.date_returned - l.due_date <= 9999
    AND NOT EXISTS (SELECT 1 FROM overdue_fines f WHERE f.loan_id = l.loan_id)
    AND EXISTS (SELECT 1 FROM members m WHERE m.member_id = l.member_id))
SELECT (SELECT max(overdue_fine_id) FROM overdue_fines) + row_number() OVER (ORDER BY loan_id) AS overdue_fine_id,
       loan_id, member_id, fine AS overdue_fine, CAST(0 AS DECIMAL(10,2)) AS amount_repaid,
       fine AS outstanding_balance
FROM q
"""


def _max_id(df: DataFrame, col: str) -> int:
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def backfill_missing_fines(lib: Library) -> DataFrame:
    """The missing fine of each late-returned loan that has none; new fines only.

    New ids continue the fines' id sequence in loan_id order.  Loans of
    unknown members and loans more than 9,999 days late are skipped.
    """
    days = C.days_between("due_date", "date_returned")
    loans = (lib.loans.where((F.col("date_returned") > F.col("due_date")) & (days <= 9999))
             .join(lib.overdue_fines.select("loan_id"), "loan_id", "left_anti")
             .join(lib.members.select("member_id"), "member_id", "left_semi")
             .select("loan_id", "member_id", new_fine(days).alias("overdue_fine")))
    start = _max_id(lib.overdue_fines, "overdue_fine_id") + 1
    return (assign_ids(loans, "loan_id", start, "overdue_fine_id")
            .select("overdue_fine_id", "loan_id", "member_id", "overdue_fine",
                    F.lit(ZERO).cast(S.MONEY).alias("amount_repaid"),
                    F.col("overdue_fine").alias("outstanding_balance")))


# -- rebuilding fines from the ledger ----------------------------------------

_LATEST_SQL = """
latest AS (SELECT overdue_fine_id, amount_repaid FROM (
  SELECT overdue_fine_id, amount_repaid,
         row_number() OVER (PARTITION BY overdue_fine_id ORDER BY repayment_date DESC, repayment_id DESC) AS rn
  FROM repayments) WHERE rn = 1)"""

REBUILD_FINES_FROM_LEDGER_SQL = f"""
WITH {_LATEST_SQL}
SELECT f.overdue_fine_id, f.loan_id, f.member_id, f.overdue_fine,
       CAST(coalesce(latest.amount_repaid, 0) AS DECIMAL(10,2)) AS amount_repaid,
       CAST(f.overdue_fine - coalesce(latest.amount_repaid, 0) AS DECIMAL(10,2)) AS outstanding_balance
FROM overdue_fines f LEFT JOIN latest ON f.overdue_fine_id = latest.overdue_fine_id
"""


def latest_payments(repayments: DataFrame) -> DataFrame:
    """Per fine, the amount of its latest ledger row (by date, then repayment_id)."""
    return repayments.groupBy("overdue_fine_id").agg(
        F.max_by("amount_repaid", F.struct("repayment_date", "repayment_id")).alias("ledger_repaid"))


def rebuild_fines_from_ledger(lib: Library) -> DataFrame:
    """Every fine with repaid amount and balance set from its latest ledger payment."""
    repaid = F.coalesce("ledger_repaid", F.lit(ZERO))
    return (lib.overdue_fines.drop("amount_repaid", "outstanding_balance")
            .join(latest_payments(lib.repayments), "overdue_fine_id", "left")
            .select("overdue_fine_id", "loan_id", "member_id", "overdue_fine",
                    repaid.cast(S.MONEY).alias("amount_repaid"),
                    (F.col("overdue_fine") - repaid).cast(S.MONEY).alias("outstanding_balance")))


REBUILD_FINES_CUMULATIVE_SQL = """
WITH s AS (SELECT overdue_fine_id, sum(amount_repaid) AS paid FROM repayments GROUP BY overdue_fine_id)
SELECT f.overdue_fine_id, f.loan_id, f.member_id, f.overdue_fine,
       CAST(coalesce(s.paid, 0) AS DECIMAL(12,2)) AS amount_repaid,
       CAST(f.overdue_fine - coalesce(s.paid, 0) AS DECIMAL(12,2)) AS outstanding_balance
FROM overdue_fines f LEFT JOIN s ON f.overdue_fine_id = s.overdue_fine_id
"""


def rebuild_fines_cumulative(lib: Library) -> DataFrame:
    """Every fine with repaid amount and balance from the sum of all its payments."""
    paid = lib.repayments.groupBy("overdue_fine_id").agg(F.sum("amount_repaid").alias("_paid"))
    repaid = F.coalesce("_paid", F.lit(ZERO))
    return (lib.overdue_fines.drop("amount_repaid", "outstanding_balance")
            .join(paid, "overdue_fine_id", "left")
            .select("overdue_fine_id", "loan_id", "member_id", "overdue_fine",
                    repaid.cast("decimal(12,2)").alias("amount_repaid"),
                    (F.col("overdue_fine") - repaid).cast("decimal(12,2)").alias("outstanding_balance")))


FINE_LEDGER_RECONCILIATION_SQL = f"""
WITH {_LATEST_SQL},
c AS (
  SELECT f.overdue_fine_id, f.amount_repaid AS stored_repaid, latest.amount_repaid AS ledger_repaid,
         f.outstanding_balance AS stored_balance,
         CAST(f.overdue_fine - f.amount_repaid AS DECIMAL(11,2)) AS expected_balance
  FROM overdue_fines f LEFT JOIN latest ON f.overdue_fine_id = latest.overdue_fine_id)
SELECT *, stored_repaid <> coalesce(ledger_repaid, 0) AS repaid_mismatch,
       stored_balance <> expected_balance AS balance_mismatch
FROM c WHERE stored_repaid <> coalesce(ledger_repaid, 0) OR stored_balance <> expected_balance
"""


def fine_ledger_reconciliation(lib: Library) -> DataFrame:
    """Fines whose stored repaid amount or balance disagrees with the ledger."""
    c = (lib.overdue_fines.join(latest_payments(lib.repayments), "overdue_fine_id", "left")
         .select("overdue_fine_id", F.col("amount_repaid").alias("stored_repaid"), "ledger_repaid",
                 F.col("outstanding_balance").alias("stored_balance"),
                 (F.col("overdue_fine") - F.col("amount_repaid")).cast("decimal(11,2)").alias("expected_balance")))
    c = c.withColumns({
        "repaid_mismatch": F.col("stored_repaid") != F.coalesce("ledger_repaid", F.lit(ZERO)),
        "balance_mismatch": F.col("stored_balance") != F.col("expected_balance"),
    })
    return c.where(F.col("repaid_mismatch") | F.col("balance_mismatch"))


MEMBER_FINE_LEDGER_SQL = """
WITH e AS (
  SELECT f.member_id, l.date_returned AS entry_date, 'fine' AS entry, f.overdue_fine_id AS entry_id,
         f.overdue_fine_id, CAST(f.overdue_fine AS DECIMAL(12,2)) AS amount
  FROM overdue_fines f LEFT JOIN loans l ON f.loan_id = l.loan_id
  UNION ALL
  SELECT coalesce(f.member_id, r.member_id), r.repayment_date, 'payment', r.repayment_id,
         r.overdue_fine_id, CAST(-r.amount_repaid AS DECIMAL(12,2))
  FROM repayments r LEFT JOIN overdue_fines f ON r.overdue_fine_id = f.overdue_fine_id)
SELECT member_id, entry_date, entry, entry_id, overdue_fine_id, amount,
       CAST(sum(amount) OVER (PARTITION BY member_id ORDER BY entry_date ASC NULLS FIRST, entry, entry_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS owed
FROM e
"""


def member_fine_ledger(lib: Library) -> DataFrame:
    """One line per fine raised and per payment, per member, with the running
    amount the member owes, as a printable statement.

    A fine is dated by the return of its loan (null when the loan is not
    known) and counts as owed; a payment is dated by its repayment date and
    is taken off.  Payments belong to the member the fine names, or to the
    payer when the fine is not known.  Within a member, lines run by date
    (undated first), fines before payments on a day, then by id; ``owed`` is
    the sum of all payments and fines up to and including the line.

    The running sum is in two steps so that a member with a very long
    history is never sorted in one task: day totals per member are summed
    in date order (one row per day with entries), and each day's lines are
    then summed from that day's opening amount.
    """
    fines = (lib.overdue_fines.join(lib.loans.select("loan_id", "date_returned"), "loan_id", "left")
             .select("member_id", F.col("date_returned").alias("entry_date"), F.lit("fine").alias("entry"),
                     F.col("overdue_fine_id").alias("entry_id"), "overdue_fine_id",
                     F.col("overdue_fine").cast("decimal(12,2)").alias("amount")))
    owner = lib.overdue_fines.select("overdue_fine_id", F.col("member_id").alias("_owner"))
    payments = (lib.repayments.join(owner, "overdue_fine_id", "left")
                .select(F.coalesce("_owner", "member_id").alias("member_id"),
                        F.col("repayment_date").alias("entry_date"), F.lit("payment").alias("entry"),
                        F.col("repayment_id").alias("entry_id"), "overdue_fine_id",
                        (-F.col("amount_repaid")).cast("decimal(12,2)").alias("amount")))
    lines = fines.unionByName(payments)
    days = lines.groupBy("member_id", "entry_date").agg(F.sum("amount").alias("_day"))
    before = (Window.partitionBy("member_id").orderBy(F.col("entry_date").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(F.col("member_id").alias("_m"), F.col("entry_date").alias("_d"),
                       F.coalesce(F.sum("_day").over(before), F.lit(ZERO)).alias("_open"))
    # The same null-safe keys the join hashes on, so the lines stay where the
    # join put them; grouping by them is grouping by (member_id, entry_date).
    same_day = [F.coalesce("member_id", F.lit(0).cast("long")), F.isnull("member_id"),
                F.coalesce("entry_date", F.lit(dt.date(1970, 1, 1))), F.isnull("entry_date")]
    within = (Window.partitionBy(*same_day).orderBy("entry", "entry_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = lines.join(days, F.col("member_id").eqNullSafe(F.col("_m")) & F.col("entry_date").eqNullSafe(F.col("_d")))
    return joined.select("member_id", "entry_date", "entry", "entry_id", "overdue_fine_id", "amount",
                         (F.col("_open") + F.sum("amount").over(within)).cast("decimal(18,2)").alias("owed"))
