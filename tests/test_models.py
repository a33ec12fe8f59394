"""Learned jobs against the quality each one promises."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendlake.plans import models
from lendlake.plans.trends import _titled_loans
from lendlake.sources.tables import Library


@pytest.fixture(scope="module")
def lib(spark, medium):
    return Library.open(spark, medium)


def test_late_risk_auc_and_saved_model(spark, lib, tmp_path):
    result = models.late_return_risk_model(lib, save_to=str(tmp_path))
    assert result.auc >= 0.60
    metrics = spark.read.parquet(f"{result.path}/metrics").first()
    assert metrics["cutoff"] == models.RISK_CUTOFF and metrics["holdout_auc"] == pytest.approx(result.auc)
    scores = result.scores.collect()
    open_ids = {r[0] for r in lib.loans.where(F.col("date_returned").isNull()).select("loan_id").collect()}
    assert {r["loan_id"] for r in scores} == open_ids
    assert all(0.0 <= r["late_probability"] <= 1.0 for r in scores)


def test_risk_features_use_only_earlier_months(spark):
    # Made-up loans: the later loan's lateness must not leak into the earlier one.
    loans = spark.createDataFrame(
        [(1, 5, 1, dt.date(2024, 1, 3), dt.date(2024, 1, 10), dt.date(2024, 1, 30)),
         (2, 5, 1, dt.date(2024, 3, 3), dt.date(2024, 3, 10), dt.date(2024, 3, 30))],
        "loan_id long, member_id long, item_id long, date_taken_out date, due_date date, date_returned date"
    ).withColumn("overdue_fee", F.lit(None).cast("decimal(5,2)"))
    copies = spark.createDataFrame([(1, 1)], "item_id long, item_type_id int")
    feats = {r["loan_id"]: r for r in models.risk_features(Library(spark, None, {"loans": loans, "copies": copies})).collect()}
    assert feats[1]["prior_loans"] == 0 and feats[2]["prior_loans"] == 1
    assert feats[2]["prior_late_rate"] > feats[1]["prior_late_rate"]


def test_forecast_shape_and_backtest(lib):
    fc = models.weekly_demand_forecast(lib).collect()
    assert len(fc) == 4 * 13 and all(r["forecast"] >= 0 for r in fc)
    weeks = sorted({r["week_start"] for r in fc})
    assert weeks[0] == dt.date(2024, 12, 30) and all(w.weekday() == 0 for w in weeks)
    for r in models.forecast_backtest(lib).collect():
        if r["mean_weekly_loans"] >= 100:
            assert r["mape"] <= 0.25


def test_recommendations_are_ten_unborrowed_titles(lib):
    recs = models.title_recommendations(lib)
    rows = recs.collect()
    borrowed = {(r[0], r[1], r[2]) for r in _titled_loans(lib).select("member_id", "title_key", "author_key").distinct().collect()}
    per = {}
    for r in rows:
        per.setdefault(r["member_id"], []).append(r)
        assert (r["member_id"], r["title_key"], r["author_key"]) not in borrowed
    counts = {}
    for m, _, _ in borrowed:
        counts[m] = counts.get(m, 0) + 1
    assert set(per) == {m for m, n in counts.items() if n >= 3}
    for m, rs in per.items():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, 11))
        assert len({(r["title_key"], r["author_key"]) for r in rs}) == 10
        assert all(a["score"] >= b["score"] for a, b in zip(rs, rs[1:]))


def test_recommendations_beat_overall_top_ten(lib):
    ours, popular = models.recommendation_hit_rates(lib)
    assert ours > popular


def test_segments_use_all_five_and_equal_features_agree(lib):
    seg = models.member_segments(lib)
    assert {r[0] for r in seg.select("segment").distinct().collect()} == set(range(5))
    feats = models.member_features(lib)
    joined = feats.join(seg, "member_id")
    cols = [c for c in feats.columns if c != "member_id"]
    clash = joined.groupBy(*cols).agg(F.countDistinct("segment").alias("k")).where("k > 1").count()
    assert clash == 0
    members_in_loans = lib.loans.select("member_id").distinct().count()
    assert seg.count() == members_in_loans
