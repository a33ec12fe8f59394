"""Runnable jobs: each takes a Spark session and a folder of tables.

A job opens the folder as a :class:`~lendlake.sources.tables.Library`, runs
one operator with its default parameters and returns the lazy result.  Call
the operator itself to pass other parameters or tables derived in Spark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lendlake.plans import (accounts, catalogue, changes, circulation, daily_run, database_load, departures, estimates,
                            fines, links, membership, models, quality, replay, reports, shelves, sql_catalogue, trends)
from lendlake.operators.requests import Outcome
from lendlake.sources.tables import Library, content_version, new_run_dir, save_table, saved, table_path, work_dir
from lendlake.streaming import circulation_streams, request_streams
from lendlake.streaming.micro_batches import BatchLog, request_stream


def _lib(spark: SparkSession, folder: str) -> Library:
    return Library.open(spark, folder)


def _run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for what one run of ``job`` writes, below the shared work folder."""
    return new_run_dir(work_dir(spark), f"runs/{job}")


def _written(spark: SparkSession, job: str, outcome: Outcome) -> DataFrame:
    """Writes an outcome to a new run folder and returns its result as written.

    The folder holds the new state tables as ``<table>.parquet``, the refused
    requests under ``rejected/<job>`` and, unless it is one of the tables, the
    ``result``; ``inputFiles()`` of what is returned leads there.
    """
    run = _run_folder(spark, job)
    outcome.write(run, job)
    for name, table in outcome.tables.items():
        if table is outcome.result:
            return spark.read.schema(table.schema).parquet(table_path(run, name))
    return saved(outcome.result, f"{run}/result")


# Bumped whenever the stored stream state changes shape, so old state is never reused.
STATE_VERSION = "2"


def _state_root(spark: SparkSession, folder: str, job: str, tables: Iterable[str]) -> str:
    """Where a streaming job over ``tables`` of ``folder`` keeps its state in the shared work folder.

    The same files always map to the same place, so running the job again resumes
    from its checkpoint; replaced files start over.
    """
    return f"{work_dir(spark)}/streams/{job}/{STATE_VERSION}-{content_version(spark, folder, tables)}"


def _collected(spark: SparkSession, folder: str, name: str) -> BatchLog:
    source = request_stream(spark, folder, name)
    return request_streams.collect_requests(source, _state_root(spark, folder, f"collect_{name}", [name]))


def _day_log(spark: SparkSession, folder: str) -> BatchLog:
    source = request_stream(spark, folder, "checkout_requests")
    return request_streams.count_days(source, _state_root(spark, folder, "checkouts_by_day", ["checkout_requests"]))


def _checkout_log(spark: SparkSession, folder: str) -> BatchLog:
    source = request_stream(spark, folder, "checkout_requests")
    return circulation_streams.stream_checkouts(_lib(spark, folder), source,
                                                _state_root(spark, folder, "stream_checkouts",
                                                            ["members", "copies", "loans", "checkout_requests"]))


def _return_log(spark: SparkSession, folder: str) -> BatchLog:
    source = request_stream(spark, folder, "return_requests")
    return circulation_streams.stream_returns(_lib(spark, folder), source,
                                              _state_root(spark, folder, "stream_returns",
                                                          ["loans", "copies", "overdue_fines", "return_requests"]))


# -- desk reports --------------------------------------------------------------

def search_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return reports.search_catalog(_lib(spark, folder))


def loans_due_soon(spark: SparkSession, folder: str) -> DataFrame:
    return reports.loans_due_soon(_lib(spark, folder))


def loan_history_details(spark: SparkSession, folder: str) -> DataFrame:
    return reports.loan_history_details(_lib(spark, folder))


def loan_history_all_loans(spark: SparkSession, folder: str) -> DataFrame:
    return reports.loan_history_all_loans(_lib(spark, folder))


def count_loans_on(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_loans_on(_lib(spark, folder))


def loans_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return reports.loans_by_date(_lib(spark, folder))


def member_loan_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.member_loan_history(_lib(spark, folder))


def overdue_loans(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overdue_loans(_lib(spark, folder))


def open_loan_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.open_loan_counts(_lib(spark, folder))


def available_copy_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.available_copy_counts(_lib(spark, folder))


def archived_member_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.archived_member_lookup(_lib(spark, folder))


# -- circulation analytics -----------------------------------------------------


def monthly_circulation_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_circulation_by_type(_lib(spark, folder))


def top_titles_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.top_titles_by_month(_lib(spark, folder))


def copy_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    return trends.copy_utilisation(_lib(spark, folder))


def member_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trends.member_activity_summary(_lib(spark, folder))


def late_return_rate_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return trends.late_return_rate_by_type(_lib(spark, folder))


def late_days_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return trends.late_days_histogram(_lib(spark, folder))


def copy_status_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return trends.copy_status_conflicts(_lib(spark, folder))


def loans_after_departure(spark: SparkSession, folder: str) -> DataFrame:
    return trends.loans_after_departure(_lib(spark, folder))


def dormant_members(spark: SparkSession, folder: str) -> DataFrame:
    return trends.dormant_members(_lib(spark, folder))


def collection_profile(spark: SparkSession, folder: str) -> DataFrame:
    return trends.collection_profile(_lib(spark, folder))


def lost_copies_with_open_loans(spark: SparkSession, folder: str) -> DataFrame:
    return trends.lost_copies_with_open_loans(_lib(spark, folder))


def overdue_notices(spark: SparkSession, folder: str) -> DataFrame:
    return trends.overdue_notices(_lib(spark, folder))


def duplicate_catalogue_titles(spark: SparkSession, folder: str) -> DataFrame:
    return trends.duplicate_catalogue_titles(_lib(spark, folder))


def title_demand_vs_copies(spark: SparkSession, folder: str) -> DataFrame:
    return trends.title_demand_vs_copies(_lib(spark, folder))


def borrowing_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return trends.borrowing_by_age_band(_lib(spark, folder))


def join_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    return trends.join_cohort_activity(_lib(spark, folder))


def weekday_loan_profile(spark: SparkSession, folder: str) -> DataFrame:
    return trends.weekday_loan_profile(_lib(spark, folder))


def members_sharing_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return trends.members_sharing_contacts(_lib(spark, folder))


def open_loans_month_end(spark: SparkSession, folder: str) -> DataFrame:
    return trends.open_loans_month_end(_lib(spark, folder))


def weeding_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return trends.weeding_candidates(_lib(spark, folder))


# -- fines and ledger ------------------------------------------------------------


def member_fine_statement(spark: SparkSession, folder: str) -> DataFrame:
    return fines.member_fine_statement(_lib(spark, folder))


def outstanding_fines_aging(spark: SparkSession, folder: str) -> DataFrame:
    return fines.outstanding_fines_aging(_lib(spark, folder))


def repeat_fines(spark: SparkSession, folder: str) -> DataFrame:
    return fines.repeat_fines(_lib(spark, folder))


def overpaid_fines(spark: SparkSession, folder: str) -> DataFrame:
    return fines.overpaid_fines(_lib(spark, folder))


def cross_member_repayments(spark: SparkSession, folder: str) -> DataFrame:
    return fines.cross_member_repayments(_lib(spark, folder))


def repayments_before_return(spark: SparkSession, folder: str) -> DataFrame:
    return fines.repayments_before_return(_lib(spark, folder))


def fee_income_by_method_month(spark: SparkSession, folder: str) -> DataFrame:
    return fines.fee_income_by_method_month(_lib(spark, folder))


def assess_late_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the loans with their late fees recomputed; returns each loan's fee."""
    loans = fines.with_late_fees(_lib(spark, folder).loans)
    return _written(spark, "assess_late_fees", Outcome(loans, {"loans": loans})).select("loan_id", "overdue_fee")


def backfill_missing_fines(spark: SparkSession, folder: str) -> DataFrame:
    """Raises the missing fines and writes overdue_fines with them appended; returns the new ones."""
    lib = _lib(spark, folder)
    run = _run_folder(spark, "backfill_missing_fines")
    new = saved(fines.backfill_missing_fines(lib), f"{run}/result")
    save_table(lib.overdue_fines.unionByName(new), table_path(run, "overdue_fines"))
    return new


def rebuild_fines_from_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return fines.rebuild_fines_from_ledger(_lib(spark, folder))


def rebuild_fines_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    return fines.rebuild_fines_cumulative(_lib(spark, folder))


def fine_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return fines.fine_ledger_reconciliation(_lib(spark, folder))


# -- data quality ------------------------------------------------------------------


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_lib(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_primary_keys(_lib(spark, folder))


def check_unique_emails(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique_emails(_lib(spark, folder))


def check_email_format(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_email_format(_lib(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(_lib(spark, folder))


def check_value_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_value_bounds(_lib(spark, folder))


def data_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Writes today's audit, counts and violating rows, and returns the counts."""
    return quality.write_audit(_lib(spark, folder), _run_folder(spark, "data_quality_audit"), dt.date.today())


def load_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the kept rows as a snapshot and the rows set aside to a quarantine table beside it.

    Returns the counts per state table.
    """
    return quality.load_snapshot(spark, folder).write(_run_folder(spark, "load_snapshot"))


# -- batch changes ---------------------------------------------------------------
# Each writes the new state tables and the refused requests to a new run folder
# and returns the operator's result.


def ingest_copies(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "ingest_copies", catalogue.ingest_copies(_lib(spark, folder)))


def ingest_members(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "ingest_members", membership.ingest_members(_lib(spark, folder)))


def apply_member_updates(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "apply_member_updates", membership.apply_member_updates(_lib(spark, folder)))


def member_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return membership.member_snapshot_as_of(_lib(spark, folder))


def remove_members(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "remove_members", membership.remove_members(_lib(spark, folder)))


def process_checkouts(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "process_checkouts", circulation.process_checkouts(_lib(spark, folder)))


def process_returns(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "process_returns", circulation.process_returns(_lib(spark, folder)))


def process_repayments(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "process_repayments", circulation.process_repayments(_lib(spark, folder)))


def process_repeat_returns(spark: SparkSession, folder: str) -> DataFrame:
    """As process_returns, but a loan is fined once, however often it is returned or corrected."""
    return _written(spark, "process_repeat_returns", circulation.process_returns(_lib(spark, folder), on_repeat="skip"))


def process_instalments(spark: SparkSession, folder: str) -> DataFrame:
    """As process_repayments, but payments on a fine add up instead of replacing each other."""
    return _written(spark, "process_instalments", circulation.process_repayments(_lib(spark, folder), mode="sum"))


def replay_circulation(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "replay_circulation", replay.replay_circulation(_lib(spark, folder)))


def merge_repeat_fines(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "merge_repeat_fines", accounts.merge_repeat_fines(_lib(spark, folder)))


def settle_fine_credits(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "settle_fine_credits", accounts.settle_fine_credits(_lib(spark, folder)))


def archive_departed_members(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "archive_departed_members", departures.archive_departed_members(_lib(spark, folder)))


def prepare_database_load(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "prepare_database_load", database_load.prepare_database_load(_lib(spark, folder)))


def refresh_copy_statuses(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, "refresh_copy_statuses", shelves.refresh_copy_statuses(_lib(spark, folder)))


def serve_waiting_list(spark: SparkSession, folder: str) -> DataFrame:
    return shelves.serve_waiting_list(_lib(spark, folder))


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, or resumes, the day's batches and lists every row of the state tables that they changed."""
    return changes.snapshot_changes(_lib(spark, folder), f"{work_dir(spark)}/daily_circulation_run")


def keep_counts_current(spark: SparkSession, folder: str) -> DataFrame:
    """Brings the stored counts up to date from the changes of the day's run."""
    return changes.keep_counts_current(_lib(spark, folder), f"{work_dir(spark)}/daily_circulation_run")


def daily_circulation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, or resumes, the day's batches below the session's shared work folder."""
    return daily_run.daily_circulation_run(_lib(spark, folder), f"{work_dir(spark)}/daily_circulation_run")


# -- streams -----------------------------------------------------------------------
# Each reads its request table as a stream until all of it is processed and
# returns the result as it stands after the whole table.


def stream_checkouts(spark: SparkSession, folder: str) -> DataFrame:
    return circulation_streams.checkout_results(_checkout_log(spark, folder))


def stream_returns(spark: SparkSession, folder: str) -> DataFrame:
    return circulation_streams.return_results(_return_log(spark, folder))


def stream_repayments(spark: SparkSession, folder: str) -> DataFrame:
    lib = _lib(spark, folder)
    source = request_stream(spark, folder, "payment_requests")
    root = _state_root(spark, folder, "stream_repayments", ["members", "overdue_fines", "repayments", "payment_requests"])
    log = circulation_streams.stream_repayments(lib, source, root)
    return circulation_streams.repayment_fines(lib, log)


def daily_checkout_counts(spark: SparkSession, folder: str) -> DataFrame:
    return request_streams.daily_checkout_counts(_day_log(spark, folder))


def weekly_active_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    return request_streams.weekly_active_borrowers(_day_log(spark, folder))


def desk_sessions(spark: SparkSession, folder: str) -> DataFrame:
    source = request_stream(spark, folder, "checkout_requests")
    root = _state_root(spark, folder, "desk_sessions", ["checkout_requests"])
    return request_streams.desk_sessions(request_streams.collect_sessions(source, root))


def dedupe_request_streams(spark: SparkSession, folder: str) -> DataFrame:
    frames = [request_streams.deduplicated(_collected(spark, folder, n), n)
              for n in ("checkout_requests", "return_requests", "payment_requests")]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return request_streams.late_arrivals(_lib(spark, folder))


def open_loans_running(spark: SparkSession, folder: str) -> DataFrame:
    return request_streams.open_loans_running(_lib(spark, folder), _checkout_log(spark, folder),
                                              _return_log(spark, folder))


# -- estimates and links -------------------------------------------------------------


def approx_distinct_borrowers_per_title(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_borrowers_per_title(_lib(spark, folder))


def approx_loan_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_loan_length_quantiles(_lib(spark, folder))


def heavy_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.heavy_borrowers(_lib(spark, folder))


def sample_loans_for_audit(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.sample_loans_for_audit(_lib(spark, folder))


def household_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return links.household_clusters(_lib(spark, folder))


def overlapping_loans(spark: SparkSession, folder: str) -> DataFrame:
    return links.overlapping_loans(_lib(spark, folder))


def co_borrowed_titles(spark: SparkSession, folder: str) -> DataFrame:
    return links.co_borrowed_titles(_lib(spark, folder))


# -- models ------------------------------------------------------------------------


def late_return_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Scores open loans; the model, its cut-off and hold-out AUC are saved in the work folder."""
    return models.late_return_risk(_lib(spark, folder), save_to=f"{work_dir(spark)}/models/late_return_risk")


def weekly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.weekly_demand_forecast(_lib(spark, folder))


def title_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return models.title_recommendations(_lib(spark, folder))


def member_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.member_segments(_lib(spark, folder))


def loans_per_day_range(spark: SparkSession, folder: str) -> DataFrame:
    return reports.loans_per_day_range(_lib(spark, folder))


def copies_due_back_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.copies_due_back_by_day(_lib(spark, folder))


def member_monthly_statement(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.member_monthly_statement(_lib(spark, folder))


def library_sql_views(spark: SparkSession, folder: str) -> DataFrame:
    return sql_catalogue.library_sql_views(_lib(spark, folder))


def member_fine_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return fines.member_fine_ledger(_lib(spark, folder))
