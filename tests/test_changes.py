"""Changes between snapshots and the counts kept from them."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from lendlake import jobs
from lendlake.sources import schema as S
from lendlake.sources.tables import Library, content_version


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replaced_requests_are_noticed(spark, small, tmp_path):
    folder = str(tmp_path / "library")
    os.mkdir(folder)
    for name in S.ALL_TABLES:
        os.symlink(os.path.join(small, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    first = content_version(spark, folder, S.ALL_TABLES)
    assert first == content_version(spark, folder, S.ALL_TABLES)
    total = jobs.daily_checkout_counts(spark, folder).agg(F.sum("requests")).first()[0]
    requests = os.path.join(folder, "checkout_requests.parquet")
    os.remove(requests)
    half = Library.open(spark, small).checkout_requests.where("seq % 2 = 0")
    half.write.parquet(str(tmp_path / "half"))
    shutil.copytree(str(tmp_path / "half"), requests)
    assert content_version(spark, folder, S.ALL_TABLES) != first
    after = jobs.daily_checkout_counts(spark, folder).agg(F.sum("requests")).first()[0]
    assert after == half.select("seq").distinct().count() < total
