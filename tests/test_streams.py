"""Streaming jobs: results after the whole stream, restart, and redelivery."""

import os

import pytest
from pyspark.sql import functions as F

from lendlake import jobs
from lendlake.sources import schema as S
from lendlake.sources.tables import Library
from lendlake.streaming import request_streams as rs
from lendlake.streaming.micro_batches import request_stream
from oracle import assert_same

SQL_CASES = ["daily_checkout_counts", "weekly_active_borrowers", "desk_sessions", "dedupe_request_streams",
             "late_arrivals"]


@pytest.mark.parametrize("name", SQL_CASES)
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, name):
    folder = request.getfixturevalue(scale)
    assert_same(getattr(jobs, name)(spark, folder), getattr(rs, name.upper() + "_SQL"), folder)


def _split(spark, lib, name, folder, parts=3, redeliver=True):
    """Writes a request table as several files in seq order; the first row of
    each later file repeats the last row of the file before it."""
    df = lib[name]
    probs = ", ".join(str(i / parts) for i in range(1, parts))
    bounds = df.selectExpr(f"percentile_approx(seq, array({probs}))").first()[0]
    edges = [None] + list(bounds) + [None]
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("seq") <= edges[i + 1])
        part = df.where(cond)
        if redeliver and edges[i] is not None:
            part = part.unionByName(df.where(F.col("seq") == edges[i]))
        path = f"{folder}/part{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(src_parts, target, upto):
    """Links the first ``upto`` parts into the streamed folder, in order."""
    os.makedirs(target, exist_ok=True)
    for i, p in enumerate(src_parts[:upto]):
        for f in sorted(os.listdir(p)):
            if f.endswith(".parquet") and not os.path.exists(f"{target}/{i:03d}-{f}"):
                os.link(f"{p}/{f}", f"{target}/{i:03d}-{f}")


def _stream_folder(tmp_path, name):
    stream_dir = tmp_path / "in"
    return str(stream_dir), str(stream_dir / f"{name}.parquet")


def test_open_loans_running_matches_batch(spark, small):
    got = {tuple(r) for r in jobs.open_loans_running(spark, small).collect()}
    want = {tuple(r) for r in rs.open_loans_batch(Library.open(spark, small)).collect()}
    assert got == want


@pytest.mark.parametrize("name, collect", [("daily_checkout_counts", rs.count_days),
                                           ("weekly_active_borrowers", rs.count_days),
                                           ("desk_sessions", rs.collect_sessions)])
def test_window_state_survives_a_restart(spark, tmp_path, small, name, collect):
    parts = _split(spark, Library.open(spark, small), "checkout_requests", str(tmp_path / "parts"))
    folder, target = _stream_folder(tmp_path, "checkout_requests")
    for upto in (1, 3, 3):
        _stage(parts, target, upto)
        log = collect(request_stream(spark, folder, "checkout_requests", 1), str(tmp_path / "s"))
    assert len(log.committed()) == 3
    assert_same(getattr(rs, name)(log), getattr(rs, name.upper() + "_SQL"), small)


def test_redelivered_rows_count_once(spark, tmp_path, small):
    lib = Library.open(spark, small)
    parts = _split(spark, lib, "checkout_requests", str(tmp_path / "parts"))
    folder, target = _stream_folder(tmp_path, "checkout_requests")
    _stage(parts, target, 3)
    log = rs.collect_requests(request_stream(spark, folder, "checkout_requests", 1), str(tmp_path / "s"))
    reqs = rs.distinct_requests_of(log, "checkout_requests")
    assert reqs.count() == reqs.select("seq").distinct().count() == lib.checkout_requests.select("seq").distinct().count()


def test_sessions_across_block_edges_match_brute_force(spark):
    import datetime as dt
    import random
    # Made-up request times for three members, many crossing hour edges.
    rnd = random.Random(3)
    rows, seq = [], 0
    for m in (1, 2, 3):
        t = dt.datetime(2025, 1, 1, 8, 0)
        for _ in range(300 if m == 1 else 40):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 12, 29, 30, 31, 45, 90, 600]), seconds=rnd.randint(0, 59))
            seq += 1
            rows.append((seq, m, t))
    df = spark.createDataFrame(rows, "seq long, member_id long, requested_at timestamp_ntz")
    # The same requests found in two batches, every third one in the second.
    batches = [df.where("seq % 3 > 0"), df.where("seq % 3 = 0")]
    whole = rs.joined_sessions(rs.sessions_in_blocks(df))
    parts = [rs.joined_sessions(rs.sessions_in_blocks(b)) for b in batches]
    joined = rs.joined_sessions(parts[0].unionByName(parts[1]))
    want = []
    for m in (1, 2, 3):
        ts = sorted(t for _, mm, t in rows if mm == m)
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev < dt.timedelta(minutes=30):
                n += 1
            else:
                want.append((m, start, prev, n))
                start, n = t, 1
            prev = t
        want.append((m, start, prev, n))
    for got in (whole, joined):
        assert sorted(tuple(r) for r in got.collect()) == sorted(want)
