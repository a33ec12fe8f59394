"""Data-quality checks against their plain-SQL statements, and the checked load."""

import pytest
from pyspark.sql import functions as F

from lendlake import jobs
from lendlake.plans import quality
from lendlake.sources import tables
from lendlake.sources.tables import Library
from oracle import assert_same

NAMES = ["check_not_null", "check_primary_keys", "check_unique_emails", "check_email_format",
         "check_foreign_keys", "check_value_bounds", "data_quality_audit", "load_snapshot"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, name):
    folder = request.getfixturevalue(scale)
    assert_same(getattr(jobs, name)(spark, folder), getattr(quality, name.upper() + "_SQL"), folder)


def test_audit_has_23_rows(spark, odd):
    rows = jobs.data_quality_audit(spark, odd).collect()
    assert len(rows) == 23 and any(r["violations"] > 0 for r in rows)


def test_planted_faults_are_found(spark):
    # Made-up rows for the test: one null name, one repeated key, one over-long
    # post code, one bad email and one loan of an unknown member.
    members = spark.createDataFrame(
        [(1, None, "B", "a1", "a2", "P", "1990-01-01", "x@y.z", None, "u", "p", "2020-01-01", None),
         (2, "A", "B", "a1", "a2", "P" * 21, "1990-01-01", "bad-email", None, "u", "p", "2020-01-01", None),
         (2, "A", "B", "a1", "a2", "P", "1990-01-01", "X@Y.Z ", None, "u", "p", "2020-01-01", None)],
        "member_id bigint, first_name string, last_name string, address1 string, address2 string, "
        "post_code string, dob string, email string, telephone string, username string, password string, "
        "date_joined string, date_left string")
    for c in ("dob", "date_joined", "date_left"):
        members = members.withColumn(c, F.to_date(c))
    loans = spark.createDataFrame([(10, 99, 5)], "loan_id bigint, member_id bigint, item_id bigint")
    copies = spark.createDataFrame([(5, "T", 9)], "item_id bigint, item_title string, item_type_id int") \
        .withColumn("item_status_id", F.lit(1))
    empty_archive = members.limit(0)
    lib = Library(spark, None, {"members": members, "archived_members": empty_archive})
    assert {tuple(r) for r in quality.check_not_null(
        Library(spark, None, {**{t: members.limit(0) for t in ()}, "members": members,
                              "archived_members": empty_archive,
                              "copies": spark.read.schema(quality.S.COPIES).json(spark.sparkContext.emptyRDD()),
                              "loans": spark.read.schema(quality.S.LOANS).json(spark.sparkContext.emptyRDD()),
                              "overdue_fines": spark.read.schema(quality.S.OVERDUE_FINES).json(spark.sparkContext.emptyRDD()),
                              "repayments": spark.read.schema(quality.S.REPAYMENTS).json(spark.sparkContext.emptyRDD())})
    ).collect()} == {("members", 1, "first_name")}
    assert {tuple(r)[:2] for r in quality.check_email_format(lib).collect()} == {("members", 2)}
    emails = quality.check_unique_emails(lib).collect()
    assert [(r["email_key"], r["member_ids"]) for r in emails] == [("x@y.z", [1, 2])]
    fk_lib = Library(spark, None, {"members": members, "loans": loans, "copies": copies})
    fk = quality.check_foreign_keys(Library(spark, None, {
        **{k: fk_lib[k] for k in ("members", "loans")},
        "copies": copies.withColumn("isbn", F.lit(None).cast("string")),
        "overdue_fines": spark.read.schema(quality.S.OVERDUE_FINES).json(spark.sparkContext.emptyRDD()),
        "repayments": spark.read.schema(quality.S.REPAYMENTS).json(spark.sparkContext.emptyRDD())}))
    assert {tuple(r) for r in fk.collect()} == {("copies", 5, "item_type_id", 9), ("loans", 10, "member_id", 99)}


def test_load_snapshot_missing_column_fails(spark, tmp_path, small):
    spark.read.parquet(f"{small}/members.parquet").drop("email").write.parquet(str(tmp_path / "members.parquet"))
    with pytest.raises(ValueError):
        quality.load_snapshot(spark, str(tmp_path))


def test_load_snapshot_keeps_clean_rows(spark, odd):
    loaded = quality.load_snapshot(spark, odd)
    rows = {r["table_name"]: r for r in loaded.summary.collect()}
    assert all(r["rows_read"] == r["rows_kept"] + r["rows_set_aside"] for r in rows.values())
    assert loaded.tables.loans.count() == rows["loans"]["rows_kept"]
    assert loaded.quarantine.count() == sum(r["rows_set_aside"] for r in rows.values())


def test_audit_is_written_dated_with_rows_beside_it(spark, odd, tmp_path):
    import datetime as dt
    counts = quality.write_audit(Library.open(spark, odd), str(tmp_path), dt.date(2025, 1, 2))
    assert counts.count() == 23
    base = tmp_path / "audit_date=2025-01-02"
    for check in ("not_null", "primary_key", "unique_email", "email_format", "foreign_key", "value_width"):
        assert (base / "rows" / check).exists()
    written = {(r["table_name"], r["check_name"]): r["violations"] for r in counts.collect()}
    assert written[("loans", "foreign_key")] == quality.check_foreign_keys(Library.open(spark, odd)) \
        .where("child_table = 'loans'").count()


def test_quarantine_is_written(spark, odd, tmp_path):
    loaded = quality.load_snapshot(spark, odd)
    loaded.write_quarantine(str(tmp_path / "quarantine"))
    back = spark.read.parquet(str(tmp_path / "quarantine"))
    assert back.count() == loaded.quarantine.count() and set(back.columns) == {"table_name", "row_key", "reason", "row"}


def test_large_tables_are_checked_in_tasks_of_bounded_size(spark, medium, monkeypatch):
    lib = Library.open(spark, medium)
    whole = quality.check_foreign_keys(lib).collect()
    monkeypatch.setattr(tables, "TASK_ROWS", 1_000)
    bounded = quality.check_foreign_keys(lib)
    assert sorted(map(tuple, bounded.collect())) == sorted(map(tuple, whole))
    plan = bounded._jdf.queryExecution().executedPlan().toString()
    assert f"{-(-lib.loans.count() // 1_000)}), REPARTITION_BY_NUM" in plan
    assert "HashAggregate" not in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_keys_of_large_tables_are_counted_in_tasks_of_bounded_size(spark, medium, monkeypatch):
    lib = Library.open(spark, medium)
    lib = lib.replace(loans=lib.loans.unionByName(lib.loans.limit(5)))
    whole = quality.check_primary_keys(lib).collect()
    monkeypatch.setattr(tables, "TASK_ROWS", 1_000)
    bounded = quality.check_primary_keys(lib)
    assert sorted(map(tuple, bounded.collect())) == sorted(map(tuple, whole))
    assert f"{-(-lib.loans.count() // 1_000)}), REPARTITION_BY_NUM" in _plan(bounded)


def test_loaded_rows_are_neither_sorted_by_key_nor_joined_to_be_counted(spark, medium, tmp_path):
    loaded = quality.load_snapshot(spark, medium)
    assert "hashpartitioning(loan_id" not in _plan(loaded.tables.loans)
    assert "Join" not in _plan(loaded.write(str(tmp_path / "loaded")))
