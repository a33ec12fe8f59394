"""Statements, merged fines and settled credits: SQL statements, plain Python and their laws."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendlake.plans import accounts
from lendlake.sources.tables import Library
from oracle import assert_same


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_statement_matches_sql_and_carries_forward(spark, request, scale):
    folder = request.getfixturevalue(scale)
    statement = accounts.member_monthly_statement(Library.open(spark, folder))
    assert_same(statement, accounts.MEMBER_MONTHLY_STATEMENT_SQL, folder)
    owed = defaultdict(dict)
    for r in statement.collect():
        owed[r["member_id"]][r["month"].year * 12 + r["month"].month] = (r["owed_start"], r["owed_end"])
    for months in owed.values():
        for month, (_, end) in months.items():
            if month < 2024 * 12 + 12:
                assert months.get(month + 1, (0, 0))[0] == end


def test_statement_of_other_months(spark, small):
    lib = Library.open(spark, small)
    whole = {(r["member_id"], r["month"]): tuple(r) for r in accounts.member_monthly_statement(lib).collect()}
    part = accounts.member_monthly_statement(lib, "2022-03-15", "2022-05-01").collect()
    assert {str(r["month"]) for r in part} == {"2022-03-01", "2022-04-01", "2022-05-01"}
    assert all(whole[r["member_id"], r["month"]] == tuple(r) for r in part)


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_merged_fines(spark, request, scale):
    folder = request.getfixturevalue(scale)
    lib = Library.open(spark, folder)
    merged = accounts.merge_repeat_fines(lib)
    assert_same(merged.result, accounts.MERGE_REPEAT_FINES_SQL, folder)

    def total(df):
        return df.agg(F.sum("amount_repaid")).first()[0]

    assert total(merged.result) == total(lib.overdue_fines)
    after = lib.replace(**merged.tables)
    kept = {r["overdue_fine_id"] for r in merged.result.collect()}
    named = {r["overdue_fine_id"] for r in lib.repayments.join(lib.overdue_fines, "overdue_fine_id", "left_semi").collect()}
    dropped = {r["overdue_fine_id"]: r["kept_fine_id"] for r in merged.extra["dropped_fines"].collect()}
    assert dropped and set(dropped.values()) <= kept and not set(dropped) & kept
    assert {r["overdue_fine_id"] for r in after.repayments.join(after.overdue_fines, "overdue_fine_id", "left_semi").collect()} == {
        dropped.get(i, i) for i in named}
    assert after.repayments.count() == lib.repayments.count()
    again = accounts.merge_repeat_fines(after)
    assert sorted(map(tuple, again.result.collect())) == sorted(map(tuple, merged.result.collect()))
    assert again.extra["dropped_fines"].count() == 0


def settled(fines):
    """Each fine's repaid amount, and the transfers, by moving credit fine by fine."""
    repaid, moves, members = {f["overdue_fine_id"]: f["amount_repaid"] for f in fines}, [], defaultdict(list)
    for f in sorted(fines, key=lambda f: f["overdue_fine_id"]):
        members[f["member_id"]].append(f)
    for member, own in members.items():
        for source in own:
            for target in own:
                credit = repaid[source["overdue_fine_id"]] - source["overdue_fine"]
                debt = target["overdue_fine"] - repaid[target["overdue_fine_id"]]
                if credit > 0 and debt > 0:
                    amount = min(credit, debt)
                    repaid[source["overdue_fine_id"]] -= amount
                    repaid[target["overdue_fine_id"]] += amount
                    moves.append((member, source["overdue_fine_id"], target["overdue_fine_id"], amount))
    return repaid, moves


@pytest.mark.parametrize("ids_per_range", [accounts.IDS_PER_RANGE, 7])
def test_settled_credits(spark, small, monkeypatch, ids_per_range):
    monkeypatch.setattr(accounts, "IDS_PER_RANGE", ids_per_range)
    lib = Library.open(spark, small)
    # Made up for the test: a few members with many overpaid and unpaid fines.
    few = lib.overdue_fines.withColumns({
        "member_id": F.pmod("member_id", F.lit(9)).cast("long"),
        "amount_repaid": F.when(F.pmod(F.hash("overdue_fine_id"), F.lit(3)) == 0, F.col("overdue_fine") * 2)
        .otherwise(F.col("amount_repaid")).cast("decimal(10,2)")})
    for fines in (lib.overdue_fines, few):
        outcome = accounts.settle_fine_credits(lib.replace(overdue_fines=fines))
        before = [r.asDict() for r in fines.collect()]
        repaid, moves = settled(before)
        stored = {f["overdue_fine_id"]: f for f in before}
        rows = outcome.result.collect()
        assert {r["overdue_fine_id"]: r["amount_repaid"] for r in rows} == repaid
        for r in rows:
            old = stored[r["overdue_fine_id"]]
            changed = r["amount_repaid"] != old["amount_repaid"]
            assert r["outstanding_balance"] == (r["overdue_fine"] - r["amount_repaid"] if changed else old["outstanding_balance"])
        assert sorted(map(tuple, outcome.extra["transfers"].collect())) == sorted(moves)
        again = accounts.settle_fine_credits(lib.replace(overdue_fines=outcome.result))
        assert again.extra["transfers"].collect() == [] and Decimal(0) == sum(
            (r["amount_repaid"] - repaid[r["overdue_fine_id"]] for r in again.result.collect()), Decimal(0))
