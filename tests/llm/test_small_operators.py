"""Mixing, URL rules, packing, winnowing and licence scans against plain Python."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlake.llm import license_scan, license_texts, mixing, packing, url_filter, winnowing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def reshared(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_ = dict.fromkeys(names, 0.0), set(names)
    excess = share * sum(sizes.values())
    while excess > 1e-6 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += excess * weight[s] / total
        excess = sum(max(0, target[s] - most * sizes[s]) for s in names)
        for s in names:
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


def test_mixing_meets_targets(spark):
    pick = random.Random(2)
    rows = [(k, "w " * pick.randrange(1, 60), pick.choice(["a", "a", "a", "a", "b", "c", "é", "Z", None]), 0)
            for k in range(4000)] + [(9001, None, "empty", 0), (9002, "", "empty", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    want = reshared(sizes)
    got = {r["source"]: r["target"] for r in mixing.source_targets(sized).collect()}
    assert got == pytest.approx(want)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    taken = defaultdict(int)
    for r in mixed.collect():
        taken[r["source"]] += len((r["text"] or "").split())
    for source, target in want.items():
        assert taken[source] == pytest.approx(target, rel=0.15), source
    assert max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) == 2
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("bad.net", "", "block"),
                                   ("example.org", "/en/1", "block")], "host string, path string, verdict string")
    urls = ["http://a.Example.ORG/es/x?q#f", "http://example.org/en/12", "http://example.org/en/2", "https://notexample.org/es/",
            "http://bad.net", "http://x.bad.net?q=/es/", "http://org", None, "", "no scheme", "http://", "a\nb://bad.net/",
            "http://example.org/en/12", "http://example.org/" + "long/" * 3000]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {
        0: ("a.example.org", "example.org/es/", "block"), 1: ("example.org", "example.org/en/1", "block"),
        2: ("example.org", "org/", "allow"), 3: ("notexample.org", "org/", "allow"), 4: ("bad.net", "bad.net", "block"),
        5: ("x.bad.net", "bad.net", "block"), 6: ("org", None, "allow"), 7: ("", None, "allow"), 8: ("", None, "allow"),
        9: ("", None, "allow"), 10: ("", None, "allow"), 11: ("bad.net", "bad.net", "block"),
        12: ("example.org", "example.org/en/1", "block"), 13: ("example.org", "org/", "allow")}
    assert url_filter.judge_urls(pages.limit(0), rules).collect() == []
    assert {r["verdict"] for r in url_filter.judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}


def test_best_fit_takes_the_tightest_sequence():
    assert packing.best_fit([10, 7, 6, 4, 3, 3, 1], 10) == ([0, 1, 2, 2, 1, 3, 3], [0, 0, 0, 6, 7, 0, 3])
    lengths = sorted(np.random.default_rng(1).integers(1, 2049, 5000).tolist(), reverse=True)
    sequence, _ = packing.best_fit(lengths, 2048)
    filled = np.bincount(sequence, lengths)
    assert filled.max() <= 2048 and filled.sum() == sum(lengths) and len(filled) <= 1.01 * sum(lengths) / 2048 + 1


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    texts = [None, "", " ", "  two  gaps", "ends in gap  ", "a \n b", "\n\n\n", "x<|endoftext|>y", "don't  stop  now",
             "éà " * 3000, "nospace" * 4000, "tab\t\tand line\n next", " leading", "a   b"] + [f"word{k} is here" for k in range(300)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, offset long")
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    rows = packing.pack(docs, RANKS, keep_ids=True).collect()
    pieces, places = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        pieces[r["doc_id"]][r["start"]] = bytes(r["ids"])
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for k, text in enumerate(texts):
        ids = np.frombuffer(b"".join(v for _, v in sorted(pieces[k].items())), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1], text
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 2048
    assert packing.pack(docs.limit(0), RANKS).collect() == []


def test_winnowing_guarantee_and_plain_selection(spark):
    pick = random.Random(5)
    shared = [f"s{k}" for k in range(20)]
    rows = [(k, " \n".join([f"a{pick.randrange(9)}" for _ in range(pick.randrange(80))] + shared * (k % 2)
                           + [f"b{pick.randrange(9)}" for _ in range(pick.randrange(80))])) for k in range(40)]
    rows += [(100, None), (101, ""), (102, " \t"), (103, "one two"), (104, " one\ttwo "), (105, "same " * 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("m", winnowing.marks("text"))
    got = {r["doc_id"]: r for r in docs.select("doc_id", winnowing.hashes("m").alias("h"), winnowing.positions("m").alias("p"),
                                               winnowing.as_text("m").alias("t")).collect()}
    odd = [got[k]["h"] for k in range(1, 40, 2)]
    assert set.intersection(*map(set, odd))
    assert got[100]["t"] == got[101]["t"] == got[102]["t"] != got[103]["t"] == got[104]["t"]
    assert got[105]["p"] == list(range(15, 496)) and len(got[105]["h"]) == 1
    one = spark.createDataFrame([(" ".join(f"v{k}" for k in range(60)),)], "text string")
    words = [f"v{k}" for k in range(60)]
    grams = spark.createDataFrame([(i, *words[i:i + 5]) for i in range(56)], "i int, a string, b string, c string, d string, e string")
    values = [r[0] >> 26 & (1 << 38) - 1 for r in grams.orderBy("i").select(F.xxhash64(*(F.xxhash64(c) for c in "abcde"))).collect()]
    signed = [v - (1 << 38) if v >> 37 else v for v in values]
    want = sorted({max(range(s, s + 16), key=lambda i: (-signed[i], i)) for s in range(41)})
    assert one.select(winnowing.marks("text").alias("m")).select(winnowing.positions("m")).first()[0] == want


def test_license_notices(spark):
    rows = [(k, f"Some first line.\n{notice}\nlast") for k, (_, notice) in enumerate(license_scan.TEMPLATES, 100)]
    rows += [(50, None), (51, ""), (52, "Released under the sun."), (53, "released under THE mit license\nReleased under the MIT License!"),
             (54, "word " * 50_000), (55, "License")]
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, (name, _) in enumerate(license_scan.TEMPLATES, 100):
        assert (got[k]["license"], got[k]["line"], got[k]["n_notices"]) == (name, 1, 1)
    assert (got[53]["license"], got[53]["line"], got[53]["n_notices"], got[53]["dice"]) == ("MIT", 0, 2, 1.0)
    assert all(got[k]["license"] is None and got[k]["n_notices"] == 0 for k in (50, 51, 52, 54, 55))


def test_license_notices_in_long_lines(spark):
    notice = "Released under the MIT License."
    rows = [(1, notice.replace(" ", " " * 200)), (2, "*" * 500 + notice + "-" * 500), (3, " ".join([notice] * 8))]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["license"] for r in got} == dict.fromkeys((1, 2, 3), "MIT")


def test_license_texts_and_wordings(spark):
    full = dict(license_texts.TEXTS)
    rows = [("MIT", "Copyright (c) 2020 Jane Doe. Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
            ("MIT", "MIT License\n\n" + full["MIT"].replace("free of charge", "without any charge")),
            ("ISC", "int x;\n" + full["ISC"]), ("BSD-2-Clause", full["BSD-2-Clause"]), ("BSD-3-Clause", full["BSD-3-Clause"]),
            ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
            (None, "The boat was released under the MIT banner.")]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r["doc_id"]: r["license"] for r in license_scan.scan_licenses(docs).collect()}
    assert got == {k: name for k, (name, _) in enumerate(rows)}


def test_every_license_of_a_document(spark):
    text = "Released under the MIT License.\nx\nThis work is licensed under the GNU General Public License, version 3.\nMIT License"
    rows = [(1, text), (2, "none"), (3, None)]
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(found) for found in got[1]["licenses"]] == [("MIT", 1.0, 0), ("GPL-3.0", 1.0, 2)]
    assert (got[1]["license"], got[1]["n_notices"], got[2]["licenses"], got[3]["licenses"]) == ("MIT", 2, [], [])
