"""Word hashes of texts that are made to collide in a plain polynomial hash."""

import pyarrow as pa

from lendlake.llm.jaccard_join import near_duplicate_groups
from lendlake.llm.line_dedup import drop_repeated_lines
from lendlake.llm.words import Words


def doubled(times):
    """Two texts whose letters a and b are swapped; powers modulo 2^64 hash them alike."""
    one, other = "a", "b"
    for _ in range(times):
        one, other = one + other, other + one
    return one, other


def test_swapped_letters_have_their_own_hash():
    one, other = doubled(12)
    hashes = Words(pa.array([f"{one} x {other}", other, one])).hashes
    assert hashes[0] != hashes[2]
    assert hashes[2] == hashes[3] and hashes[0] == hashes[4]


def test_lines_and_documents_of_swapped_letters_stay_apart(spark):
    one, other = doubled(11)
    docs = spark.createDataFrame([(1, one), (2, other), (3, one)], "doc_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()}
    assert kept[1] == one and kept[2] == other and one not in (kept.get(3) or "")
    label = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert label == {1: 1, 2: 2, 3: 1}
