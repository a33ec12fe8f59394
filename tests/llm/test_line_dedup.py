"""Perfect hashing and line removal against plain Python over small rows."""

from collections import defaultdict

import numpy as np
import pytest

from lendlake.llm.line_dedup import drop_repeated_lines
from lendlake.llm.perfect_hash import PerfectHash

SPACE = " \t\n\v\f\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.mark.parametrize("n", [0, 1, 2, 100, 50_000])
def test_slots_are_a_permutation(n):
    keys = np.unique(np.random.default_rng(n).integers(-2**63, 2**63 - 1, n))
    held = PerfectHash.build(keys)
    assert sorted(PerfectHash(held.sizes, held.bits).slots(keys)) == list(range(len(keys)))


def expected(rows):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(SPACE).translate(LOWER)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keys = [line.strip(SPACE).translate(LOWER) for line in lines]
        kept = [x for x, k in zip(lines, keys) if len(k) < 10 or len(holders[k]) < 2 or min(holders[k]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_matches_plain_python(spark):
    shared = "A line that Many share"
    rows = [(5, f"{shared}\nown words of five\n{shared}\n"), (2, f"  {shared.lower()} \r\nshort\nshort"),
            (9, f"short\n{shared.upper()}\t"), (7, None), (1, ""), (3, "\n\n"), (4, "ééééééééé\nééééééééé"),
            (6, "ÉÉÉÉÉÉÉÉÉÉ\nééééééééé"), (8, "éééééééééé"), (10, "éééééééééé x\néééééééééé"),
            (11, "\n".join(f"line number {k}" for k in range(3000))),
            (12, "\n".join(f"line number {k}" for k in range(0, 6000, 2)))]
    docs = spark.createDataFrame([(*r, "s", 1) for r in rows], "doc_id long, text string, hash string, part long")
    got = drop_repeated_lines(docs).collect()
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"] or "") for r in got} == expected(rows)
    assert {(r["hash"], r["part"]) for r in got} == {("s", 1)}


def test_missing_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(None, "the very same line"), (1, "the very same line"), (1, "the very same line")]
    assert {r["n_dropped"] for r in drop_repeated_lines(spark.createDataFrame(rows, schema)).collect()} == {0}
    assert drop_repeated_lines(spark.createDataFrame([], schema)).collect() == []
