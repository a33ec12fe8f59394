"""Learned jobs: late-return risk, weekly demand forecast, title suggestions
and borrower segments.

Features are built with DataFrame aggregates; models come from Spark ML
(logistic regression, k-means), which train on the executors.  The one
per-group Python step, the weekly forecast, runs on a few hundred weekly
counts per item type.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions import columns as C
from lendlake.operators.ordering import assign_ids
from lendlake.plans.reports import _date
from lendlake.plans.trends import STATE_DAY, _titled_loans
from lendlake.sources import schema as S
from lendlake.sources.tables import Library

# -- late-return risk ----------------------------------------------------------

RISK_CUTOFF = dt.date(2024, 10, 1)
_RISK_FEATURES = ["loan_days", "short_loan", "inv_days", "weekday", "month", "prior_loans",
                  "prior_late_rate", "type_1", "type_2", "type_3", "type_4"]


def _monthly_member_history(loans: DataFrame) -> DataFrame:
    """Per member and month, loans taken and returns known (late and all) that
    month, with running totals over the member's earlier months.

    A member has at most one row per month, so the running window per member
    stays small even for the busiest account.
    """
    taken = loans.groupBy("member_id", C.month_start("date_taken_out").alias("month")).agg(
        F.count(F.lit(1)).alias("taken"))
    back = (loans.where(F.col("date_returned").isNotNull() & (F.col("date_returned") >= F.col("date_taken_out")))
            .groupBy("member_id", C.month_start("date_returned").alias("month"))
            .agg(F.count(F.lit(1)).alias("returned"),
                 F.count(F.when(F.col("date_returned") > F.col("due_date"), 1)).alias("late")))
    months = taken.join(back, ["member_id", "month"], "full").na.fill(0, ["taken", "returned", "late"])
    before = Window.partitionBy("member_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return months.select("member_id", "month",
                         F.coalesce(F.sum("taken").over(before), F.lit(0)).alias("prior_loans"),
                         F.coalesce(F.sum("returned").over(before), F.lit(0)).alias("prior_returned"),
                         F.coalesce(F.sum("late").over(before), F.lit(0)).alias("prior_late"))


def risk_features(lib: Library) -> DataFrame:
    """One row per loan with features known on the day it was taken out.

    Member history counts only months before the loan's month, so nothing
    dated after the take-out day is used.
    """
    loans = lib.loans
    hist = _monthly_member_history(loans)
    types = lib.copies.select("item_id", "item_type_id")
    days = C.days_between("date_taken_out", "due_date").cast("double")
    base = (loans.join(types, "item_id", "left")
            .withColumn("month", C.month_start("date_taken_out"))
            .join(hist, ["member_id", "month"], "left"))
    return base.select(
        "loan_id", "date_taken_out", "due_date", "date_returned",
        days.alias("loan_days"),
        (days <= 7).cast("double").alias("short_loan"),
        (F.lit(1.0) / F.greatest(days, F.lit(1.0))).alias("inv_days"),
        F.weekday("date_taken_out").cast("double").alias("weekday"),
        F.month("date_taken_out").cast("double").alias("month"),
        F.coalesce("prior_loans", F.lit(0)).cast("double").alias("prior_loans"),
        ((F.coalesce("prior_late", F.lit(0)) + F.lit(0.23)) / (F.coalesce("prior_returned", F.lit(0)) + 1))
        .alias("prior_late_rate"),
        *[(F.col("item_type_id") == t).cast("double").alias(f"type_{t}") for t in S.ITEM_TYPES],
    ).na.fill(0.0, [f"type_{t}" for t in S.ITEM_TYPES])


@dataclass
class RiskModel:
    model: PipelineModel
    cutoff: dt.date
    auc: float
    path: str | None
    scores: DataFrame


def late_return_risk_model(lib: Library, cutoff: dt.date = RISK_CUTOFF, save_to: str | None = None) -> RiskModel:
    """Trains on returned loans taken out before ``cutoff``, measures the area
    under the ROC curve on returned loans taken from then on, and scores every
    open loan.  With ``save_to``, the model and a one-row table of its cut-off
    and hold-out AUC are saved in a new folder below it."""
    feats = risk_features(lib).persist(StorageLevel.MEMORY_AND_DISK)
    returned = (feats.where(F.col("date_returned").isNotNull() & (F.col("date_returned") >= F.col("date_taken_out")))
                .withColumn("label", (F.col("date_returned") > F.col("due_date")).cast("double")))
    train = returned.where(F.col("date_taken_out") < F.lit(cutoff))
    hold = returned.where(F.col("date_taken_out") >= F.lit(cutoff))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=_RISK_FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=10, regParam=0.001,
                           standardization=True),
    ])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(model.transform(hold))
    path = None
    if save_to:
        path = f"{save_to.rstrip('/')}/{uuid.uuid4().hex}"
        model.write().save(f"{path}/model")
        lib.spark.createDataFrame([(cutoff, float(auc))], "cutoff date, holdout_auc double") \
            .coalesce(1).write.parquet(f"{path}/metrics")
    open_loans = feats.where(F.col("date_returned").isNull())
    # Open loans are few; checkpointing their scores cuts the lineage so the
    # cached features can be released before returning.
    scores = model.transform(open_loans).select(
        "loan_id", vector_to_array("probability")[1].alias("late_probability")).checkpoint()
    feats.unpersist()
    return RiskModel(model, cutoff, float(auc), path, scores)


def late_return_risk(lib: Library, save_to: str | None = None) -> DataFrame:
    """loan_id and the probability that each open loan comes back late."""
    return late_return_risk_model(lib, save_to=save_to).scores


# -- weekly demand forecast ------------------------------------------------------

FORECAST_START = dt.date(2024, 12, 30)
BACKTEST_START = dt.date(2024, 10, 7)


def weekly_type_counts(lib: Library) -> DataFrame:
    """Loans per ISO week (Monday start) and item type 1-4."""
    types = lib.copies.where(C.is_known("item_type_id", S.ITEM_TYPES)).select("item_id", "item_type_id")
    return (lib.loans.join(types, "item_id")
            .groupBy("item_type_id", F.to_date(F.date_trunc("week", "date_taken_out")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("loans")))


def _forecaster(start: dt.date, weeks: int, level_weeks: int = 12):
    schema = "item_type_id int, week_start date, forecast double"

    def fit(keys: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        hist = pdf[pd.to_datetime(pdf["week_start"]) < pd.Timestamp(start)].sort_values("week_start")
        counts = hist["loans"].astype(float).to_numpy()
        if len(counts) == 0:
            level, growth = 0.0, 0.0
        else:
            level = float(counts[-level_weeks:].mean())
            recent, earlier = counts[-52:], counts[-104:-52]
            growth = float(recent.mean() / earlier.mean() - 1.0) if len(earlier) and earlier.mean() > 0 else 0.0
        rows = []
        for h in range(weeks):
            ahead = (h + 1 + level_weeks / 2) / 52.0
            rows.append((int(keys[0]), start + dt.timedelta(weeks=h), max(0.0, level * (1.0 + growth) ** ahead)))
        return pd.DataFrame(rows, columns=["item_type_id", "week_start", "forecast"])

    return fit, schema


def forecast_weeks(counts: DataFrame, start: dt.date, weeks: int) -> DataFrame:
    """Forecast of ``weeks`` weekly counts per type from ``start``, fitted only
    on full weeks before ``start``: the mean of the last 12 weeks, grown by
    the year-on-year change of the last 52 weeks.  Weeks without loans of a
    type count as 0, so every type gets a forecast."""
    fit, schema = _forecaster(start, weeks)
    past = counts.where(F.col("week_start") < F.lit(start))
    before = F.lit(start - dt.timedelta(weeks=1))
    calendar = (past.agg(F.coalesce(F.min("week_start"), before).alias("a"),
                         F.coalesce(F.max("week_start"), before).alias("z"))
                .select(F.explode(F.sequence("a", "z", F.expr("interval 7 days"))).alias("week_start"))
                .select("week_start", F.explode(F.array(*map(F.lit, S.ITEM_TYPES))).alias("item_type_id")))
    return (calendar.join(past, ["item_type_id", "week_start"], "left").fillna(0, ["loans"])
            .groupBy("item_type_id").applyInPandas(fit, schema))


def weekly_demand_forecast(lib: Library, start: dt.date = FORECAST_START, weeks: int = 13) -> DataFrame:
    """Forecast weekly loans per item type for ``weeks`` weeks from ``start``."""
    return forecast_weeks(weekly_type_counts(lib), start, weeks)


def forecast_backtest(lib: Library, start: dt.date = BACKTEST_START, weeks: int = 12) -> DataFrame:
    """Mean absolute percentage error per type of the same method fitted before ``start``."""
    counts = weekly_type_counts(lib)
    fc = forecast_weeks(counts, start, weeks)
    return (fc.join(counts, ["item_type_id", "week_start"], "left")
            .groupBy("item_type_id")
            .agg(F.avg(F.abs(F.col("forecast") - F.coalesce("loans", F.lit(0))) / F.col("loans")).alias("mape"),
                 F.avg(F.coalesce("loans", F.lit(0))).alias("mean_weekly_loans")))


# -- title suggestions -------------------------------------------------------------

def title_recommendations(lib: Library, top: int = 10, min_titles: int = 3,
                          loans: DataFrame | None = None) -> DataFrame:
    """Ten titles per active borrower that they never borrowed, most borrowed first.

    Titles are ranked by how many loans they had (the score is that share of
    all loans), with a hash of the title breaking ties.  A member who borrowed
    ``n`` titles needs only the first ``top + n`` ranks, so each member lists
    exactly those ranks and meets the ranked titles through an equi-join on
    rank; no member is paired with the whole catalogue.  On this library's
    history, measured by hiding each member's latest title, this beats
    implicit-feedback ALS by a wide margin.
    """
    titled = _titled_loans(lib) if loans is None else loans
    borrowed = titled.groupBy("member_id", "title_key", "author_key").agg(F.count(F.lit(1)).alias("n"))
    counts = titled.groupBy("title_key", "author_key").agg(F.count(F.lit(1)).alias("loans"))
    # Order key: more loans first, then a hash of the title; unique per title.
    order = (F.lit(-(1 << 31)) * F.col("loans")) + F.pmod(F.xxhash64("title_key", "author_key"), F.lit(1 << 31))
    total = counts.agg(F.sum("loans")).first()[0] or 1
    ranked = assign_ids(counts.withColumn("_order", order), "_order", 1, "title_rank") \
        .withColumn("score", F.col("loans") / F.lit(float(total))).drop("_order")
    per_member = borrowed.groupBy("member_id").agg(F.count(F.lit(1)).alias("titles"))
    wanted = (per_member.where(F.col("titles") >= min_titles)
              .select("member_id", F.explode(F.sequence(F.lit(1), F.col("titles") + top)).alias("title_rank")))
    candidates = wanted.join(ranked, "title_rank")
    unseen = candidates.join(borrowed.select("member_id", "title_key", "author_key"),
                             ["member_id", "title_key", "author_key"], "left_anti")
    pick = unseen.withColumn("rank", F.row_number().over(Window.partitionBy("member_id").orderBy("title_rank")))
    return (pick.where(F.col("rank") <= top)
            .select("member_id", F.col("rank").cast("int"), "title_key", "author_key", F.col("score").cast("double")))


def recommendation_hit_rates(lib: Library, top: int = 10) -> tuple[float, float]:
    """Share of members whose hidden latest title is among their suggestions,
    and among the ``top`` titles borrowed most overall, training without it."""
    titled = _titled_loans(lib)
    latest = titled.groupBy("member_id").agg(
        F.max_by(F.struct("title_key", "author_key"), F.struct("date_taken_out", "loan_id")).alias("h"))
    hidden = latest.select("member_id", F.col("h.title_key").alias("title_key"), F.col("h.author_key").alias("author_key"))
    train = titled.join(hidden, ["member_id", "title_key", "author_key"], "left_anti")
    recs = title_recommendations(lib, top, loans=train)
    members = recs.select("member_id").distinct()
    held_out = hidden.join(members, "member_id", "left_semi")
    n = held_out.count()
    hits = held_out.join(recs, ["member_id", "title_key", "author_key"], "left_semi").count()
    popular = (train.groupBy("title_key", "author_key").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), "title_key", "author_key").limit(top))
    pop_hits = held_out.join(popular, ["title_key", "author_key"], "left_semi").count()
    return hits / max(n, 1), pop_hits / max(n, 1)


# -- borrower segments ---------------------------------------------------------------

_SEGMENT_FEATURES = ["loans_per_year", "late_share", "median_days", "share_1", "share_2", "share_3", "share_4", "owed"]


def member_features(lib: Library, as_of: dt.date = STATE_DAY) -> DataFrame:
    """Borrowing features of every member_id found in loans.

    A membership spans the time from its first loan to ``as_of``, at least 30 days.
    """
    loans = lib.loans.join(lib.copies.select("item_id", "item_type_id"), "item_id", "left")
    held = C.days_between("date_taken_out", "date_returned")
    per = loans.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("date_taken_out").alias("first"),
        F.count(F.when(F.col("date_returned").isNotNull(), 1)).alias("returned"),
        F.count(F.when(F.col("date_returned") > F.col("due_date"), 1)).alias("late"),
        F.percentile_approx(F.when(held >= 0, held), 0.5).alias("median_days"),
        *[F.count(F.when(F.col("item_type_id") == t, 1)).alias(f"n_{t}") for t in S.ITEM_TYPES])
    owed = lib.overdue_fines.groupBy("member_id").agg(
        F.sum(F.col("overdue_fine") - F.col("amount_repaid")).cast("double").alias("owed"))
    years = F.greatest(C.days_between("first", _date(as_of)), F.lit(30)) / F.lit(365.25)
    return (per.join(owed, "member_id", "left")
            .select("member_id", (F.col("n") / years).alias("loans_per_year"),
                    F.when(F.col("returned") > 0, F.col("late") / F.col("returned")).otherwise(0.0).alias("late_share"),
                    F.coalesce(F.col("median_days").cast("double"), F.lit(0.0)).alias("median_days"),
                    *[(F.col(f"n_{t}") / F.col("n")).alias(f"share_{t}") for t in S.ITEM_TYPES],
                    F.coalesce("owed", F.lit(0.0)).alias("owed")))


def member_segments(lib: Library, k: int = 5, seed: int = 11) -> DataFrame:
    """Five borrower segments by k-means on standardised features."""
    feats = member_features(lib).persist(StorageLevel.MEMORY_AND_DISK)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=_SEGMENT_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=20),
    ])
    model = pipeline.fit(feats)
    segments = model.transform(feats).select("member_id", F.col("segment").cast("int")).checkpoint()
    feats.unpersist()
    return segments
