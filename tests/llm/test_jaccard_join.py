"""Near-duplicate groups against a brute-force version over small rows."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lendlake.llm.jaccard_join import _candidates, _differences, _pairs_within_groups, _remaining_pairs, _set_ids, near_duplicate_groups, shingle_sets

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text):
    w = WORD.findall((text or "").translate(LOWER))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    top = {doc_id: doc_id for doc_id in sets}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                top[y] = x
    return {doc_id: (len(s), find(doc_id)) for doc_id, s in sets.items()}


def edited(words, pick, edits):
    words = list(words)
    for _ in range(edits):
        at = pick.randrange(len(words))
        words[at:at + pick.randrange(2)] = [f"n{pick.randrange(10**6)}"] * pick.randrange(2)
    return words


def rows_with_near_copies():
    pick = random.Random(3)
    rows, doc_id = [], 1000
    banner = [f"banner{k}" for k in range(30)]
    for size in (5, 6, 9, 20, 60, 150, 400):
        for _ in range(6):
            text = [f"w{pick.randrange(500)}" for _ in range(size)]
            for copy in range(pick.choice([1, 2, 12])):
                words = edited(text, pick, pick.randrange(max(2, size // 25)))
                doc_id -= 1
                rows.append((doc_id, " ".join(banner * pick.randrange(2) + words)))
                if copy % 3 == 0:
                    text = words
    return rows


def test_matches_brute_force(spark):
    rows = rows_with_near_copies() + [
        (1, None), (2, ""), (3, " \n"), (4, "Two words"), (5, "two\twords"), (6, "two"), (7, "a b c d e"),
        (8, "A B c d e"), (9, "a b c d e f"), (10, "x y " * 4000), (11, "y x " * 3000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n long")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs).collect()}
    want = expected(rows)
    assert len({c for _, c in want.values()}) < len(rows) - 50
    assert got == want


def test_missing_ids_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(None, "one two three four five six"), (4, "one two three four five six"), (4, "one two three four five six"),
            (7, "one two three four five six"), (None, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (0, 0), (4, 4), (4, 4), (7, 4)]
    assert near_duplicate_groups(spark.createDataFrame([], schema)).collect() == []


def test_copies_just_short_of_their_source(spark):
    """Copies take their edits from one pool, so many link with each other but not with the text they were made from."""
    pick = random.Random(11)
    rows = []
    for source, kinds in enumerate(("delete", "insert", "replace", "mixed")):
        text = [f"s{source}w{k}" for k in range(130)]
        pool = [(at, pick.choice(["delete", "insert", "replace"]) if kinds == "mixed" else kinds) for at in range(5, 125, 8)]
        for copy in range(60):
            words = list(text)
            for at, kind in sorted(pick.sample(pool, pick.randrange(2, 6)), reverse=True):
                new = f"e{at}" if pick.random() < 0.7 else f"n{copy}x{at}"
                words[at:at + (kind != "insert")] = [] if kind == "delete" else [new]
            rows.append((1000 * source + copy + 1, " ".join(words)))
        rows.append((1000 * source + 900, " ".join(text)))
    pick.shuffle(rows)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == expected(rows)


def test_linked_sets_share_what_the_lookup_needs():
    """Random sets around a hub: a link that the hub does not explain meets a looked-up difference."""
    pick, found = random.Random(12), 0
    for _ in range(60000):
        hub = set(range(pick.randrange(5, 30)))
        pool = [100 + k for k in range(6)]
        x, y = ({k for k in hub if pick.random() > 0.15} | set(pick.sample(pool, pick.randrange(4))) for _ in range(2))
        percent = pick.choice([76, 80, 90])

        def link(a, b):
            return 100 * len(a & b) >= percent * len(a | b)

        if x and y and link(x, y) and not link(x, hub):
            extra, missing = sorted(y - hub), sorted(hub - y)
            pick.shuffle(missing)
            probes = len(extra) + len(missing) - (percent * len(extra) + 100 * len(missing)) // (100 + percent)
            looked_up = (extra + [~m for m in missing])[:probes]
            assert set(looked_up) & ((x - hub) | {~m for m in hub - x})
            found += 1
    assert found > 500


def test_copies_of_an_absent_text_are_not_paired_with_each_other(spark):
    """The hub is a copy too, so all others differ from it by its own changes; only links and few other pairs may be looked at."""
    pick = random.Random(13)

    def copy(changes):
        return (set(range(150)) - set(pick.sample(range(150), changes))) | {pick.randrange(10**3, 10**9) for _ in range(changes)}

    sets = [copy(6), *(copy(pick.randrange(11, 16)) for _ in range(300))]
    sets += [s - set(pick.sample(sorted(s), 5)) for s in sets[1:61]]
    packed = [np.sort(np.array(list(s), dtype=np.uint64)).tobytes() for s in sets]
    held = spark.createDataFrame([(k, k, 0, bytearray(b), bytearray(packed[0])) for k, b in enumerate(packed)],
                                 "set_id long, label long, hub long, a_shingles binary, b_shingles binary")
    held = held.mapInArrow(_differences(80), "set_id long, label long, hub long, linked boolean, n int, probes int, reach int, "
                                             "differences array<long>")
    got = {(r["src"], r["dst"]) for r in _pairs_within_groups(held, 80).collect()}

    def link(a, b):
        return 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])

    wanted = {(a, b) for b in range(len(sets)) for a in range(1, b) if link(a, b) and not (link(a, 0) and link(b, 0))}
    assert len(wanted) >= 60 and wanted <= got
    assert len(got) < 0.2 * len(sets) ** 2 / 2


def test_loosely_related_copies_are_not_paired_with_each_other(spark):
    """Copies that share half of their shingles have no common hub; only those that link may be paired."""
    pick = random.Random(14)
    rows = []
    for copy in range(200):
        own = pick.sample(range(20), 4)
        words = [f"c{copy}p{k}w{j}" if k in own else f"p{k}w{j}" for k in range(20) for j in range(25)]
        rows.append((copy, " ".join(words)))
        if copy % 10 == 0:
            rows.append((copy + 1000, " ".join(words[:-9])))
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    row, hashes = shingle_sets(pa.array([text for _, text in rows]), 5)
    set_ids = _set_ids(row, hashes, len(rows))[1].tolist()
    sets = spark.createDataFrame([(k, bytearray(hashes[row == r].tobytes())) for r, k in enumerate(set_ids)], "set_id long, shingles binary")
    postings = _candidates(texts, 5, 80, np.zeros(0, np.uint64)).withColumn("label", F.col("set_id"))
    got = {(r["src"], r["dst"]) for r in _remaining_pairs(postings, sets, 80).collect()}
    known = [shingles(text) for _, text in rows]
    wanted = {tuple(sorted((set_ids[a], set_ids[b]))) for b in range(len(rows)) for a in range(b)
              if 100 * len(known[a] & known[b]) >= 80 * len(known[a] | known[b])}
    assert len(wanted) == 20 and wanted <= {tuple(sorted(p)) for p in got}
    assert len(got) < 0.02 * len(rows) ** 2 / 2
