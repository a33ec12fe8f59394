"""Passage removal against a brute-force version over small rows."""

import random
import re
from collections import Counter

from lendlake.llm.substring_dedup import remove_repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")


def expected(rows, size):
    words = {doc_id: WORD.findall(text or "") for doc_id, text in rows}
    seen = Counter(tuple(w[i:i + size]) for w in words.values() for i in range(len(w) - size + 1))
    out = {}
    for doc_id, w in words.items():
        gone = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for k in range(size)}
        out[doc_id] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def rows_with_shared_passages():
    pick = random.Random(7)
    vocabulary = [f"w{k}" for k in range(40)] + ["é", "ßx", "a.b", " ", "\x1c"]
    shared = [[pick.choice(vocabulary) for _ in range(n)] for n in (34, 35, 36, 50, 90, 200)]
    rows = []
    for doc_id in range(60):
        words = []
        for _ in range(pick.randrange(6)):
            words += [pick.choice(vocabulary) for _ in range(pick.randrange(60))]
            part = pick.choice(shared)
            words += part[pick.randrange(3) * 5:]
        rows.append((doc_id * 3, "".join(x + pick.choice([" ", "\n", " \t "]) for x in words)))
    return rows + [(1, None), (2, ""), (4, " \n "), (5, "one two"), (7, "again " * 90), (8, "again " * 34),
                   (10, " ".join(f"x{k}" for k in range(35))), (11, " ".join(f"x{k}" for k in range(36)))]


def test_matches_brute_force(spark):
    rows = rows_with_shared_passages()
    for size in (35, 8):
        docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, place long")
        got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"])
               for r in remove_repeated_passages(docs, size).collect()}
        assert got == expected(rows, size)


def test_missing_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    got = remove_repeated_passages(spark.createDataFrame([(None, "a " * 80), (None, None)], schema)).collect()
    assert sorted(tuple(r)[1:3] for r in got) == [(0, 0), (80, 0)]
    assert remove_repeated_passages(spark.createDataFrame([], schema)).collect() == []
