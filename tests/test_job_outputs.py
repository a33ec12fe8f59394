"""What the batch jobs leave in their run folders."""

import datetime as dt
import os
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from lendlake import jobs
from lendlake.plans import models
from lendlake.sources.tables import Library

BATCH_JOBS = {
    "ingest_copies": {"copies": "copy_requests"},
    "ingest_members": {"members": "member_applications"},
    "process_checkouts": {"loans": "checkout_requests", "copies": None},
    "process_returns": {"loans": None, "copies": None, "overdue_fines": "return_requests"},
}


def run_folder(df, below):
    return unquote(urlparse(df.inputFiles()[0]).path).split(f"/{below}/")[0]


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_batch_jobs_write_tables_and_rejected_requests(spark, odd, job):
    result = getattr(jobs, job)(spark, odd)
    run = run_folder(result, "result")
    refused = spark.read.parquet(f"{run}/rejected/{job}")
    assert refused.count() == result.where("not accepted").count()
    assert refused.where("reason is null").count() == 0
    old = Library.open(spark, odd)
    new_id = "overdue_fine_id" if job == "process_returns" else result.columns[1]
    added = result.where(F.col("accepted") & F.col(new_id).isNotNull()).count()
    for table, grown_by in BATCH_JOBS[job].items():
        written = spark.read.parquet(f"{run}/{table}.parquet")
        assert written.columns == old[table].columns
        assert written.count() == old[table].count() + (added if grown_by else 0)


@pytest.mark.parametrize("job, table, other", [("apply_member_updates", "members", None),
                                               ("process_repayments", "overdue_fines", "repayments")])
def test_jobs_that_return_a_table_return_the_written_one(spark, odd, job, table, other):
    result = getattr(jobs, job)(spark, odd)
    run = run_folder(result, f"{table}.parquet")
    assert os.path.isdir(f"{run}/rejected/{job}")
    assert other is None or spark.read.parquet(f"{run}/{other}.parquet").count() > Library.open(spark, odd)[other].count()


def test_removed_members_move_to_the_archive(spark, medium):
    removed = jobs.remove_members(spark, medium)
    run, old = run_folder(removed, "result"), Library.open(spark, medium)
    n = removed.count()
    assert n > 0
    assert spark.read.parquet(f"{run}/members.parquet").count() == old.members.count() - n
    assert spark.read.parquet(f"{run}/archived_members.parquet").count() == old.archived_members.count() + n


def test_fee_passes_write_their_tables(spark, small):
    old = Library.open(spark, small)
    fees = jobs.assess_late_fees(spark, small)
    loans = spark.read.parquet(f"{run_folder(fees, 'loans.parquet')}/loans.parquet")
    assert loans.columns == old.loans.columns and loans.count() == old.loans.count()
    fines = jobs.backfill_missing_fines(spark, small)
    table = spark.read.parquet(f"{run_folder(fines, 'result')}/overdue_fines.parquet")
    assert table.count() == old.overdue_fines.count() + fines.count()


def test_forecast_covers_types_and_weeks_without_loans(spark):
    monday = dt.date(2024, 12, 2)
    counts = spark.createDataFrame([(1, monday, 30), (1, monday + dt.timedelta(weeks=2), 30)],
                                   "item_type_id int, week_start date, loans long")
    rows = models.forecast_weeks(counts, dt.date(2024, 12, 30), 13).collect()
    assert len(rows) == 4 * 13
    assert {r["item_type_id"]: r["forecast"] for r in rows} == {1: pytest.approx(20.0), 2: 0.0, 3: 0.0, 4: 0.0}
    assert models.forecast_weeks(counts.limit(0), dt.date(2024, 12, 30), 13).count() == 4 * 13
