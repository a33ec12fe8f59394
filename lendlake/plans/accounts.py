"""Members' fine accounts: monthly statements, double fines merged, credits settled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.requests import Outcome
from lendlake.plans.reports import _date
from lendlake.sources import schema as S
from lendlake.sources.tables import Library

FIRST_MONTH, LAST_MONTH = dt.date(2020, 1, 1), dt.date(2024, 12, 1)
#: Fines of one member whose ids lie this close are added up in one task.
IDS_PER_RANGE = 1_000_000


# -- monthly statements ----------------------------------------------------------

MEMBER_MONTHLY_STATEMENT_SQL = """
WITH e AS (
  SELECT f.member_id, f.overdue_fine AS fine, 0 AS paid, date_trunc('month', l.date_returned)::DATE AS month
  FROM overdue_fines f LEFT JOIN loans l ON f.loan_id = l.loan_id
  UNION ALL
  SELECT f.member_id, 0, r.amount_repaid, date_trunc('month', r.repayment_date)::DATE
  FROM repayments r JOIN overdue_fines f ON r.overdue_fine_id = f.overdue_fine_id),
g AS (SELECT member_id, coalesce(greatest(month, DATE '2019-12-01'), DATE '2019-12-01') AS month,
             sum(fine) AS fines, sum(paid) AS paid FROM e GROUP BY ALL),
m AS (SELECT DISTINCT member_id FROM g),
c AS (SELECT unnest(generate_series(DATE '2019-12-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month),
t AS (SELECT m.member_id, c.month, g.fines, g.paid,
             sum(coalesce(g.fines - g.paid, 0)) OVER (PARTITION BY m.member_id ORDER BY c.month) AS owed
      FROM m CROSS JOIN c LEFT JOIN g ON g.member_id = m.member_id AND g.month = c.month)
SELECT member_id, month, CAST(owed - coalesce(fines - paid, 0) AS DECIMAL(20,2)) AS owed_start,
       CAST(coalesce(fines, 0) AS DECIMAL(20,2)) AS fines_raised,
       CAST(coalesce(paid, 0) AS DECIMAL(20,2)) AS payments_taken, CAST(owed AS DECIMAL(20,2)) AS owed_end
FROM t WHERE month >= DATE '2020-01-01' AND (fines IS NOT NULL OR owed - coalesce(fines - paid, 0) <> 0)
"""


def member_monthly_statement(lib: Library, first_month: dt.date | str = FIRST_MONTH,
                             last_month: dt.date | str = LAST_MONTH) -> DataFrame:
    """Per member and month: owed at the start, fines raised, payments taken, owed at the end.

    A fine counts for the member it names, in the month in which its loan was returned;
    without that date, or with one before ``first_month``, it is part of the opening amount. A
    payment counts for the fine's member, whoever made it. Months in which nothing falls have a row
    while the amount owed is not zero: it is carried forward from the last month that has entries, of
    which a member has at most one each, however many fines there are.
    """
    first, last = F.trunc(_date(first_month), "month"), F.trunc(_date(last_month), "month")
    fines = lib.overdue_fines.select("overdue_fine_id", "loan_id", "member_id", "overdue_fine")
    none = F.lit(0).cast(S.MONEY)
    raised = (fines.join(lib.loans.select("loan_id", "date_returned"), "loan_id", "left")
              .select("member_id", F.col("overdue_fine").alias("fine"), none.alias("paid"), F.col("date_returned").alias("day")))
    taken = (lib.repayments.select("overdue_fine_id", "amount_repaid", "repayment_date")
             .join(fines.select("overdue_fine_id", "member_id"), "overdue_fine_id")
             .select("member_id", none.alias("fine"), F.col("amount_repaid").alias("paid"), F.col("repayment_date").alias("day")))
    month = F.trunc("day", "month")
    months = (raised.unionByName(taken)
              .select("member_id", "fine", "paid", F.when(month >= first, month).alias("month"))
              .where(F.col("month").isNull() | (F.col("month") <= last))
              .groupBy("member_id", "month").agg(F.sum("fine").alias("fines"), F.sum("paid").alias("payments")))
    order = Window.partitionBy("member_id").orderBy(F.col("month").asc_nulls_first())
    change = F.coalesce("fines", none) - F.coalesce("payments", none)
    run = months.withColumns({"end": F.sum(change).over(order), "next": F.lead("month").over(order), "change": change})
    # The months after an entry, up to the next one, open and close with what it left.
    start = F.coalesce(F.add_months("month", 1), first)
    stop = F.coalesce(F.add_months("next", -1), last)
    quiet = F.when((F.col("end") != 0) & (start <= stop), F.sequence(start, stop, F.expr("INTERVAL 1 MONTH")))
    own = F.when(F.col("month").isNotNull(), F.array("month")).otherwise(F.array().cast("array<date>"))
    rows = run.select("*", F.explode(F.concat(own, F.coalesce(quiet, F.array().cast("array<date>")))).alias("_month"))
    entry = F.col("_month").eqNullSafe(F.col("month"))

    def money(c: Column) -> Column:
        return F.coalesce(c, F.lit(0)).cast("decimal(20,2)")

    return rows.select("member_id", F.col("_month").alias("month"),
                       money(F.col("end") - F.when(entry, F.col("change")).otherwise(0)).alias("owed_start"),
                       money(F.when(entry, F.col("fines"))).alias("fines_raised"),
                       money(F.when(entry, F.col("payments"))).alias("payments_taken"), money(F.col("end")).alias("owed_end"))


# -- double fines ------------------------------------------------------------------

MERGE_REPEAT_FINES_SQL = """
WITH g AS (SELECT loan_id, min(overdue_fine_id) AS id, count(*) AS n, sum(amount_repaid) AS repaid
           FROM overdue_fines GROUP BY loan_id)
SELECT f.overdue_fine_id, f.loan_id, f.member_id, f.overdue_fine,
       CAST(CASE WHEN n > 1 THEN repaid ELSE f.amount_repaid END AS DECIMAL(12,2)) AS amount_repaid,
       CAST(CASE WHEN n > 1 THEN f.overdue_fine - repaid ELSE f.outstanding_balance END AS DECIMAL(12,2)) AS outstanding_balance
FROM overdue_fines f JOIN g ON f.overdue_fine_id = g.id
"""


def merge_repeat_fines(lib: Library) -> Outcome:
    """Keeps one fine per loan, the one with the lowest id, credited with what was repaid on all.

    Payments on the other fines then name the kept one. ``result`` is the new
    overdue_fines table; ``extra["dropped_fines"]`` holds the fines that went, each with the
    ``kept_fine_id`` that stands for it. A loan with one fine keeps its row as it is.
    """
    per_loan = lib.overdue_fines.groupBy(F.col("loan_id").alias("_loan")).agg(
        F.min("overdue_fine_id").alias("kept_fine_id"), F.count(F.lit(1)).alias("_fines"), F.sum("amount_repaid").alias("_repaid"))
    fines = lib.overdue_fines.join(per_loan, F.col("loan_id").eqNullSafe(F.col("_loan")))
    several = F.col("_fines") > 1
    merged = (fines.where("overdue_fine_id = kept_fine_id").withColumns({
        "amount_repaid": F.when(several, F.col("_repaid")).otherwise(F.col("amount_repaid")).cast(S.MONEY_SUM),
        "outstanding_balance": F.when(several, F.col("overdue_fine") - F.col("_repaid"))
        .otherwise(F.col("outstanding_balance")).cast(S.MONEY_SUM)}).select(*S.OVERDUE_FINES.fieldNames()))
    dropped = fines.where("overdue_fine_id <> kept_fine_id").select(*S.OVERDUE_FINES.fieldNames(), "kept_fine_id")
    moved = dropped.select("overdue_fine_id", "kept_fine_id")
    repayments = (lib.repayments.join(moved, "overdue_fine_id", "left")
                  .withColumn("overdue_fine_id", F.coalesce("kept_fine_id", "overdue_fine_id"))
                  .select(*S.REPAYMENTS.fieldNames()))
    return Outcome(merged, {"overdue_fines": merged, "repayments": repayments}, extra={"dropped_fines": dropped})


# -- credits -----------------------------------------------------------------------

def _running(amounts: DataFrame, value: str) -> DataFrame:
    """Adds ``before``: the member's sum of ``value`` over fines with a lower id.

    Sums are taken per range of ids first, so a member with very many fines is spread over tasks.
    """
    ranged = amounts.withColumn("_range", F.floor(F.col("overdue_fine_id") / IDS_PER_RANGE))
    earlier = Window.partitionBy("member_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("member_id", "_range").agg(F.sum(value).alias("_sum"))
               .select("member_id", "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried")))
    within = Window.partitionBy("member_id", "_range").orderBy("overdue_fine_id").rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(carried, ["member_id", "_range"])
            .withColumn("before", F.col("_carried") + F.col("_within")).drop("_range", "_within", "_carried"))


def settle_fine_credits(lib: Library) -> Outcome:
    """Pays what members owe on some fines with what they overpaid on others.

    Per member the smaller of total credit and total debt is moved, from and to the lowest
    fine ids first. ``result`` is the new overdue_fines table; ``extra["transfers"]`` has
    (member_id, from_fine_id, to_fine_id, amount). Total credit and debt are laid side by side as
    two lines cut into fines; each stretch between two cuts is one transfer.
    """
    over = F.col("amount_repaid") - F.col("overdue_fine")
    open_ = lib.overdue_fines.where(over != 0).select("member_id", "overdue_fine_id", over.alias("over"))
    both = (open_.groupBy("member_id").agg(F.sum(F.greatest("over", F.lit(0))).alias("_credit"),
                                           F.sum(F.greatest(-F.col("over"), F.lit(0))).alias("_debt"))
            .select("member_id", F.least("_credit", "_debt").alias("moved")).where("moved > 0"))
    sides = []
    for credit in (True, False):
        side = open_.where(F.col("over") > 0 if credit else F.col("over") < 0).withColumn("size", F.abs("over"))
        side = _running(side.join(both, "member_id"), "size").where("before < moved")
        sides.append(side.select("member_id", "overdue_fine_id", "before", "moved", F.lit(credit).alias("credit"),
                                 F.least(F.col("size"), F.col("moved") - F.col("before")).alias("part")))
    cuts = sides[0].unionByName(sides[1])

    change = cuts.select("overdue_fine_id", F.when(F.col("credit"), -F.col("part")).otherwise(F.col("part")).alias("_change"))
    repaid = F.col("amount_repaid") + F.col("_change")
    fines = (lib.overdue_fines.join(change, "overdue_fine_id", "left").withColumns({
        "amount_repaid": F.coalesce(repaid, "amount_repaid").cast(S.MONEY),
        "outstanding_balance": F.coalesce(F.col("overdue_fine") - repaid, "outstanding_balance").cast("decimal(11,2)")})
        .select(*S.OVERDUE_FINES.fieldNames()))

    at_cut = (cuts.groupBy("member_id", "before", "moved")
              .agg(F.max(F.when(F.col("credit"), F.col("overdue_fine_id"))).alias("_from"),
                   F.max(F.when(~F.col("credit"), F.col("overdue_fine_id"))).alias("_to")))
    order = Window.partitionBy("member_id").orderBy("before")
    transfers = at_cut.select(
        "member_id", F.last("_from", ignorenulls=True).over(order).alias("from_fine_id"),
        F.last("_to", ignorenulls=True).over(order).alias("to_fine_id"),
        (F.coalesce(F.lead("before").over(order), "moved") - F.col("before")).cast(S.MONEY).alias("amount"))
    return Outcome(fines, {"overdue_fines": fines}, extra={"transfers": transfers})
