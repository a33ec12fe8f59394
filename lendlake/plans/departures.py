"""Members who left and owe nothing, moved to the archive together with their history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions import columns as C
from lendlake.operators.requests import Outcome, union_all
from lendlake.plans.reports import _date
from lendlake.sources import schema as S
from lendlake.sources.tables import Library, stored

ARCHIVE_DAY = dt.date(2025, 1, 1)

ARCHIVE_DEPARTED_MEMBERS_SQL = """
WITH f AS (SELECT f.*, l.member_id AS borrower FROM overdue_fines f LEFT JOIN loans l ON f.loan_id = l.loan_id),
r AS (SELECT r.*, f.member_id AS fined, f.borrower FROM repayments r LEFT JOIN f ON r.overdue_fine_id = f.overdue_fine_id),
h AS (
  SELECT 'loan' AS kind, loan_id AS id, member_id, date_returned IS NOT NULL AS settled FROM loans
  UNION SELECT 'fine', overdue_fine_id, unnest([member_id, borrower]),
         coalesce(member_id = borrower, false) AND NOT amount_repaid < overdue_fine FROM f
  UNION SELECT 'repayment', repayment_id, unnest([member_id, fined, borrower]),
         coalesce(member_id = fined AND fined = borrower, false) FROM r),
t AS (SELECT member_id, bool_and(settled) AS settled, count(*) FILTER (WHERE kind = 'loan') AS loans,
             count(*) FILTER (WHERE kind = 'fine') AS fines, count(*) FILTER (WHERE kind = 'repayment') AS repayments
      FROM h GROUP BY member_id),
q AS (SELECT m.member_id, lower(rtrim(m.email)) AS ek, coalesce(loans, 0) AS loans, coalesce(fines, 0) AS fines,
             coalesce(repayments, 0) AS repayments
      FROM members m LEFT JOIN t ON m.member_id = t.member_id
      WHERE m.date_left <= DATE '2025-01-01' AND coalesce(t.settled, true))
SELECT member_id, loans, fines, repayments FROM q
WHERE ek IS NULL OR (member_id = (SELECT min(p.member_id) FROM q p WHERE p.ek = q.ek)
                     AND ek NOT IN (SELECT lower(rtrim(email)) FROM archived_members WHERE email IS NOT NULL))
"""


def _owners(rows: DataFrame, parents: DataFrame | None, reference: str | None, settled: Column) -> DataFrame:
    """``rows`` with ``_owners``, the members whose history they belong to, and ``_clear``: the row is
    settled, belongs to one member and refers to a row of theirs."""
    own = F.array_compact(F.array("member_id"))
    if parents is None:
        return rows.withColumns({"_owners": own, "_clear": settled})
    above = (parents.where(F.col(reference).isNotNull()).select(reference, F.explode("_owners").alias("_o"))
             .groupBy(reference).agg(F.collect_set("_o").alias("_above")))
    inherited = F.coalesce("_above", F.array().cast("array<bigint>"))
    found = F.col(reference).isNull() | (F.size(inherited) > 0)
    return (rows.join(above, reference, "left")
            .withColumn("_owners", F.array_union(own, inherited))
            .withColumn("_clear", settled & found & (F.size("_owners") == 1)).drop("_above"))


def archive_departed_members(lib: Library, as_of: dt.date | str = ARCHIVE_DAY) -> Outcome:
    """Moves members who left by ``as_of`` and owe nothing to the archive, with their loans, fines and repayments.

    A member's history is the loans naming them, the fines naming them or on those loans, and the repayments
    naming them or on those fines. Nobody is moved while a loan is open, a fine is not fully repaid, or a row of
    the history also belongs to another member or refers to a loan or fine that is not theirs; so no row that stays
    refers to one that goes. Of members with one email the lowest id goes, and none if the archive holds the email.

    ``result``: member_id and the number of loans, fines and repayments moved. The rows moved are kept
    as ``history/<table>``. Rows without a member id stay.
    """
    loans = _owners(lib.loans, None, None, F.col("date_returned").isNotNull())
    repaid = ~F.coalesce(F.col("amount_repaid") < F.col("overdue_fine"), F.lit(False))
    fines = stored(_owners(lib.overdue_fines, loans, "loan_id", repaid), "fine-owners")
    repayments = stored(_owners(lib.repayments, fines, "overdue_fine_id", F.lit(True)), "repayment-owners")
    history = {"loans": loans, "overdue_fines": fines, "repayments": repayments}

    def count(table: str) -> Column:
        return F.count_if(F.col("_table") == table)

    totals = (union_all([df.select(F.lit(name).alias("_table"), F.explode("_owners").alias("member_id"), "_clear")
                         for name, df in history.items()])
              .groupBy("member_id").agg(F.bool_and("_clear").alias("_settled"), count("loans").alias("loans"),
                                        count("overdue_fines").alias("fines"), count("repayments").alias("repayments")))
    left = (lib.members.where(F.col("member_id").isNotNull()).groupBy("member_id")
            .agg(F.bool_and(F.coalesce(F.col("date_left") <= _date(as_of), F.lit(False))).alias("_left"),
                 F.min(C.norm("email")).alias("_email")).where("_left"))
    ready = (left.join(totals, "member_id", "left").where(F.coalesce("_settled", F.lit(True)))
             .select("member_id", "_email", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loans", "fines", "repayments")]))
    ready = stored(ready, "departed-members")
    first = ready.where(F.col("_email").isNotNull()).groupBy("_email").agg(F.min("member_id").alias("member_id"))
    free = first.join(lib.archived_members.select(C.norm("email").alias("_email")), "_email", "left_anti")
    moved = stored(ready.where(F.col("_email").isNull()).unionByName(ready.join(free.select("member_id"), "member_id", "left_semi"))
                   .drop("_email"), "moved-members")

    gone = lib.members.join(moved, "member_id", "left_semi").withColumn("date_left", _date(as_of))
    tables = {"members": lib.members.join(moved, "member_id", "left_anti").select(*S.MEMBERS.fieldNames()),
              "archived_members": lib.archived_members.unionByName(gone.select(*S.ARCHIVED_MEMBERS.fieldNames()))}
    archive = {}
    for name, df in history.items():
        columns = S.STATE_TABLES[name].fieldNames()
        rows = df.withColumn("_owner", F.get("_owners", F.lit(0)))
        theirs = moved.select(F.col("member_id").alias("_owner"))
        tables[name] = rows.join(theirs, "_owner", "left_anti").select(*columns)
        archive[f"history/{name}"] = rows.join(theirs, "_owner", "left_semi").select(*columns)
    return Outcome(moved, tables, extra=archive)
