"""Ordering and request operators against brute force on small made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from lendlake.functions import columns as C
from lendlake.operators import ordering
from lendlake.operators.ordering import assign_ids, prior_max
from lendlake.operators.requests import earliest_where, first_failure, has_match


def _rows(n=120, seed=5):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(1, 10_000_000), n)
    return [(s, rnd.random() < 0.6, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 50000)))
            for s in seqs]


def test_assign_ids_over_many_ranges_matches_sorted_numbering(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, ok boolean, t timestamp_ntz").repartition(7)
    out = assign_ids(df, "seq", 1000, "id", where=F.col("ok"), rows_per_range=9)
    got = {r["seq"]: r["id"] for r in out.collect()}
    expected, nxt = {}, 1000
    for s, ok, _ in sorted(rows):
        expected[s] = nxt if ok else None
        nxt += 1 if ok else 0
    assert got == expected


def test_assign_ids_single_range(spark):
    df = spark.createDataFrame([(5,), (2,), (9,)], "seq long")
    assert {r["seq"]: r["id"] for r in assign_ids(df, "seq", 1, "id").collect()} == {2: 1, 5: 2, 9: 3}


def test_prior_max_over_many_ranges(spark):
    rows = _rows(90, seed=11)
    df = spark.createDataFrame(rows, "seq long, ok boolean, t timestamp_ntz").repartition(5)
    got = {r["seq"]: r["hw"] for r in prior_max(df, "seq", "t", "hw", rows_per_range=8).collect()}
    best, expected = None, {}
    for s, _, t in sorted(rows):
        expected[s] = best
        best = t if best is None or t > best else best
    assert got == expected


def test_first_failure_takes_first_true_and_ignores_nulls(spark):
    df = spark.createDataFrame([(None, 1), (5, None), (5, 1)], "a int, b int")
    reason = first_failure([(F.col("a").isNull(), "no a"), (F.col("b") > 0, "b positive"), (F.col("b").isNull(), "no b")])
    assert [r[0] for r in df.select(reason).collect()] == ["no a", "no b", "b positive"]


def test_has_match_never_multiplies_rows(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(1,), (1,), (1,)], "k int")
    out = has_match(left, right, "k", flag="hit").collect()
    assert sorted((r["k"] is None, r["k"], r["hit"]) for r in out) == [(False, 1, True), (False, 2, False), (True, None, False)]


def test_earliest_where_per_key(spark):
    df = spark.createDataFrame([(1, "a", True), (2, "a", True), (3, "b", False), (4, "b", True), (5, None, True)],
                               "seq long, k string, ok boolean")
    got = {r["seq"]: r["f"] for r in earliest_where(df, ["k"], F.col("ok"), "f").collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: False}


def test_simple_lower_and_age(spark):
    # Made-up values: a word-final capital sigma and a 29 February birthday.
    df = spark.createDataFrame([("ΟΔΟΣ ", dt.date(2000, 2, 29), dt.date(2023, 2, 28)),
                                ("ΟΔΟΣ", dt.date(2000, 2, 29), dt.date(2023, 3, 1))], "s string, b date, d date")
    rows = df.select(C.norm("s").alias("k"), C.age_years("b", "d").alias("age")).collect()
    assert [r["k"] for r in rows] == ["οδοσ", "οδοσ"] and [r["age"] for r in rows] == [22, 23]


def test_iso_date_parsing(spark):
    df = spark.createDataFrame([(" 2020-01-05 ",), ("05/01/2020",), ("",), ("1990-02-30",), (None,), ("2020-1-5",)], "t string")
    assert [r[0] for r in df.select(C.iso_date("t")).collect()] == [dt.date(2020, 1, 5), None, None, None, None, None]


def test_half_a_million_requests_are_numbered_in_several_tasks(spark):
    cuts = ordering._splits(spark.range(500_001).toDF("seq"), "seq", ordering.ROWS_PER_RANGE)
    assert cuts is not None and len(cuts) >= 3
