"""Physical plans: no Cartesian products or nested-loop joins, no row-at-a-time
Python, filters pushed to the Parquet scan, and only pruned columns read."""

import pytest

from lendlake import jobs

STATEFUL = {"daily_circulation_run", "stream_checkouts", "stream_returns", "stream_repayments",
            "daily_checkout_counts", "weekly_active_borrowers", "desk_sessions", "dedupe_request_streams",
            "open_loans_running", "late_return_risk", "member_segments", "household_clusters"}
ARROW_ALLOWED = {"heavy_borrowers", "weekly_demand_forecast"}

NAMES = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
               and getattr(getattr(jobs, n), "__module__", "") == "lendlake.jobs" and n not in STATEFUL)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_cartesian_or_python_rows(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan
    assert "BatchEvalPython" not in plan
    if name not in ARROW_ALLOWED:
        assert "ArrowEvalPython" not in plan and "PythonMapInArrow" not in plan and "MapInPandas" not in plan


def test_overdue_filter_reaches_the_scan(spark, small):
    plan = _plan(jobs.overdue_loans(spark, small))
    pushed = [line for line in plan.splitlines() if "loans.parquet" in line][0]
    assert "IsNull(date_returned)" in pushed and "LessThanOrEqual(due_date" in pushed


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.count_loans_on(spark, small))
    assert "ReadSchema: struct<date_taken_out:date>" in plan


def test_month_end_counts_do_not_join_loans_to_calendar(spark, small):
    plan = _plan(jobs.open_loans_month_end(spark, small))
    assert "SortMergeJoin" not in plan or plan.count("FileScan") == 1


def test_day_range_filter_reaches_the_scan(spark, small):
    plan = _plan(jobs.loans_per_day_range(spark, small))
    pushed = [line for line in plan.splitlines() if "loans.parquet" in line][0]
    assert "PushedFilters" in pushed and "GreaterThanOrEqual(date_taken_out" in pushed
    assert "ReadSchema: struct<date_taken_out:date>" in plan
