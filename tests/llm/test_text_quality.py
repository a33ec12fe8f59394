"""The quality classifier on held-out rows, sparse sites and odd input. All texts are made up."""

import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

from lendlake.llm.quality import judge_documents, site_rates, train, usable_labels

SCHEMA = "doc_id long, text string, source string, lang string, keep string"


def text(pick, good):
    words = ["".join(pick.choice(["an", "er", "th", "on", "in", "re"]) for _ in range(pick.randrange(1, 4)))
             for _ in range(pick.randrange(20, 200))]
    if good:
        return " ".join(words) + "."
    return pick.choice([lambda: "### ".join(words), lambda: " ".join(words).upper() + "!!",
                        lambda: " ".join(words[:1] * 80), lambda: " | ".join(words)])()


def test_held_out_accuracy(spark):
    pick = random.Random(11)
    truth = {k: pick.random() < 0.8 for k in range(1500)}
    docs = spark.createDataFrame([(k, text(pick, good), f"s{k % 7}", "en", "x") for k, good in truth.items()], SCHEMA)
    labels = spark.createDataFrame([(k, int(good), 0) for k, good in truth.items() if k % 3], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r["keep"] for r in judge_documents(docs, usable_labels(labels)).select("doc_id", "keep").collect()}
    held_out = [k for k in truth if k % 3 == 0]
    assert len(got) == len(truth)
    assert sum(got[k] == truth[k] for k in held_out) >= 0.97 * len(held_out)


def test_sparse_sites_are_drawn_to_the_level_above(spark):
    rows = [("big", "a", 0.9)] * 400 + [("bad", "a", 0.1)] * 400 + [("big", "new", 0.0), ("tiny", "a", 0.0), (None, None, 1.0),
                                                                    ("big", "unlabelled", None)]
    sites = spark.createDataFrame(rows, "host string, path string, good double").withColumn("fold", F.lit(0))
    found = site_rates(sites).collect()
    rates = {(r["host"], r["path"]): r["rate"] for r in found if r["fold"] == 1}
    assert 0.8 < rates["big", "unlabelled"] < 0.9
    assert all(r["rate"] == pytest.approx(0.5) for r in found if r["fold"] == 0)
    assert rates["big", "a"] == pytest.approx(0.9, abs=0.01)
    assert 0.4 < rates["big", "new"] < 0.9
    assert rates["bad", "a"] < rates["tiny", "a"] < 0.5 < rates[None, None]


def test_sites_help_where_texts_do_not_tell(spark):
    pick = random.Random(5)
    truth = {k: pick.random() < (0.95, 0.1, 0.8)[k % 3] for k in range(1800)}
    docs = spark.createDataFrame([(k, text(pick, good if k % 4 else pick.random() < 0.5), f"s{k % 3}", "en", "x")
                                  for k, good in truth.items()], SCHEMA)
    labels = spark.createDataFrame([(k, int(good), 0) for k, good in truth.items() if k % 5], "doc_id long, quality int, toxic int")
    rows = [r for r in judge_documents(docs, usable_labels(labels)).collect() if r["doc_id"] % 5 == 0]
    with_site = sum(r["keep"] == truth[r["doc_id"]] for r in rows) / len(rows)
    by_text = sum((r["evidence"] >= 0) == truth[r["doc_id"]] for r in rows) / len(rows)
    assert with_site > by_text + 0.02


def test_sites_that_do_not_differ_change_nothing(spark):
    sites = spark.range(4000).selectExpr("concat('h', id % 20) as host", "'a' as path", "cast(id % 5 as int) as fold",
                                         "cast(xxhash64(id) % 4 <> 0 as double) as good")
    rates = [r["rate"] for r in site_rates(sites).collect()]
    assert max(rates) - min(rates) < 0.06


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "", "a", None, None), (1, "", "a", None, None),
                                  (2, "x", "a", "en", "y"), (3, "long " * 100_000, "a", "en", "y")], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r["keep"] for r in judge_documents(docs, usable_labels(none)).collect()] == [True] * 5
    some = spark.createDataFrame([(1, 1, None), (2, None, 0), (3, 0, 1)], "doc_id long, quality int, toxic int")
    assert judge_documents(docs, usable_labels(some)).where(F.col("probability").isNull()).count() == 0
    assert judge_documents(docs.limit(0), usable_labels(some)).collect() == []


def test_training_needs_little_more_memory_than_its_features(spark):
    """2.5 million features of 8 bytes; sums over all of them at once took 130 MB."""
    rows = spark.range(2500).selectExpr("translate(concat_ws(' ', transform(sequence(1, 1000), k -> string(k * 7919 + id))), '0123456789', 'abcdefghij') AS text", "id % 2 = 0 AS good")
    tracemalloc.start()
    try:
        model = train(rows, rounds=2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.words.any()
    assert peak < 60e6
