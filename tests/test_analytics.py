"""Circulation analytics and fine reports against their plain-SQL statements."""

import datetime as dt
from decimal import Decimal

import pytest

from lendlake import jobs
from lendlake.plans import fines, trends
from lendlake.sources import schema as S
from lendlake.sources import tables
from lendlake.sources.tables import Library
from oracle import assert_same

NAMES = [
    "monthly_circulation_by_type",
    "top_titles_by_month",
    "copy_utilisation",
    "member_activity_summary",
    "late_return_rate_by_type",
    "late_days_histogram",
    "copy_status_conflicts",
    "loans_after_departure",
    "dormant_members",
    "collection_profile",
    "lost_copies_with_open_loans",
    "overdue_notices",
    "duplicate_catalogue_titles",
    "title_demand_vs_copies",
    "borrowing_by_age_band",
    "join_cohort_activity",
    "weekday_loan_profile",
    "members_sharing_contacts",
    "open_loans_month_end",
    "weeding_candidates",
    "member_fine_statement",
    "outstanding_fines_aging",
    "repeat_fines",
    "overpaid_fines",
    "cross_member_repayments",
    "repayments_before_return",
    "fee_income_by_method_month",
    "assess_late_fees",
    "backfill_missing_fines",
    "rebuild_fines_from_ledger",
    "rebuild_fines_cumulative",
    "fine_ledger_reconciliation",
    "member_fine_ledger",
]


def _sql(name):
    module = trends if hasattr(trends, name.upper() + "_SQL") else fines
    return getattr(module, name.upper() + "_SQL")


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, name):
    folder = request.getfixturevalue(scale)
    assert_same(getattr(jobs, name)(spark, folder), _sql(name), folder)


def test_fine_ledger_runs_by_day_then_fines_first(spark):
    D = dt.date
    loans = [(1, 1, 10, D(2024, 1, 1), D(2024, 1, 8), D(2024, 1, 10), Decimal("0.20")),
             (2, 1, 11, D(2024, 1, 1), D(2024, 1, 8), D(2024, 1, 20), Decimal("1.20"))]
    fines_rows = [(1, 1, 1, Decimal("0.20"), Decimal("0"), Decimal("0.20")),
                  (2, 2, 1, Decimal("1.20"), Decimal("0"), Decimal("1.20")),
                  (3, 99, 1, Decimal("0.50"), Decimal("0"), Decimal("0.50"))]  # loan not on record
    pays = [(1, 2, 1, Decimal("0.20"), D(2024, 1, 10), 1),  # paid by another member, same day as the fine
            (2, 1, 2, Decimal("1.00"), D(2024, 1, 25), 1),
            (3, 3, 77, Decimal("0.30"), D(2024, 1, 26), 2)]  # fine not on record: the payer's line
    lib = Library(spark, None, {"loans": spark.createDataFrame(loans, S.LOANS),
                                "overdue_fines": spark.createDataFrame(fines_rows, S.OVERDUE_FINES),
                                "repayments": spark.createDataFrame(pays, S.REPAYMENTS)})
    got = sorted(((r["member_id"], r["entry_date"] or D(1, 1, 1), r["entry"], r["entry_id"], r["owed"])
                  for r in fines.member_fine_ledger(lib).collect()))
    assert got == [(1, D(1, 1, 1), "fine", 3, Decimal("0.50")),
                   (1, D(2024, 1, 10), "fine", 1, Decimal("0.70")),
                   (1, D(2024, 1, 10), "payment", 1, Decimal("0.50")),
                   (1, D(2024, 1, 20), "fine", 2, Decimal("1.70")),
                   (1, D(2024, 1, 25), "payment", 2, Decimal("0.70")),
                   (3, D(2024, 1, 26), "payment", 3, Decimal("-0.30"))]


def test_days_on_loan_are_merged_without_listing_them(spark, medium):
    found = trends.copy_utilisation(Library.open(spark, medium))
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()


def test_days_on_loan_at_the_edges_of_the_year_and_of_the_calendar_words(spark):
    day = dt.date(2024, 1, 1)
    spans = [(1, -5, 1), (1, 0, 62), (1, 61, 63), (2, 62, 124), (2, 365, 400), (3, -9, 500), (4, 366, 370), (4, 7, 7)]
    loans = spark.createDataFrame([(i, day + dt.timedelta(s), day + dt.timedelta(e)) for i, s, e in spans],
                                  "item_id long, date_taken_out date, date_returned date")
    copies = spark.createDataFrame([(i,) for i in range(1, 6)], "item_id long")
    found = trends.copy_utilisation(Library(spark, None, {"loans": loans, "copies": copies}))
    assert {r["item_id"]: r["days_on_loan"] for r in found.collect()} == {1: 63, 2: 63, 3: 366, 4: 0, 5: 0}


@pytest.mark.parametrize("name", ["monthly_circulation_by_type", "join_cohort_activity"])
def test_borrowers_of_large_tables_are_counted_in_tasks_of_bounded_size(spark, medium, monkeypatch, name):
    monkeypatch.setattr(tables, "TASK_ROWS", 1_000)
    counted = getattr(jobs, name)(spark, medium)
    assert_same(counted, getattr(trends, name.upper() + "_SQL"), medium)
    loans = Library.open(spark, medium).loans.count()
    assert f"{-(-loans // 1_000)}), REPARTITION_BY_NUM" in counted._jdf.queryExecution().executedPlan().toString()
