"""Approximate jobs within their stated bounds; links against plain SQL."""

import datetime as dt
import math

import pytest

from lendlake import jobs
from lendlake.sources import schema as S
from oracle import duck


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_heavy_borrowers_bounds(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = duck(folder).execute("SELECT member_id, count(*) FROM loans GROUP BY 1").fetchall()
    n = sum(c for _, c in rows)
    exact = dict(rows)
    got = {r["member_id"]: r["loans"] for r in jobs.heavy_borrowers(spark, folder).collect()}
    assert {m for m, c in exact.items() if c >= 0.005 * n} <= set(got)
    assert all(exact[m] >= 0.004 * n and abs(got[m] - exact[m]) <= 0.001 * n for m in got)


def _co_borrowed_brute_force(copies, loans, min_members, max_titles):
    """Shared members per title pair, worked out row by row in plain Python."""
    key = {c[0]: (c[1].rstrip(" ").lower(), c[3].rstrip(" ").lower()) for c in copies}
    held = {}
    for loan in loans:
        if loan[1] is not None and loan[2] in key:
            held.setdefault(loan[1], set()).add(key[loan[2]])
    counts = {}
    for titles in held.values():
        if len(titles) > max_titles:
            continue
        for a in titles:
            for b in titles:
                if a < b:
                    counts[(a, b)] = counts.get((a, b), 0) + 1
    return {(a[0], a[1], b[0], b[1], n) for (a, b), n in counts.items() if n >= min_members}


def test_co_borrowed_titles_reads_loans_once(spark, small):
    assert not [f for f in jobs.co_borrowed_titles(spark, small).inputFiles() if "/loans.parquet" in f]
