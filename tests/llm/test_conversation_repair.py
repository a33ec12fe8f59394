"""Conversation repair against a search over all edits in plain Python."""

import hashlib
import random
from collections import defaultdict
from functools import cache

import numpy as np

from lendlake.llm import conversation_repair as repair

SPACE = " \t\n\v\f\r"
SCHEMA = "conv_id long, turn long, role string, text string, cost string, row int"


def cheapest(rows):
    """(price, letters, repaired rows) from all edits; ``rows`` are (role, text, must go, cut off)."""
    follows = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
    names = {"u": "user", "a": "assistant"}

    @cache
    def best(at, last, inserts=3):
        new = follows[last][-1]
        found = [(0, "", ())] if at == len(rows) and last in ("", "a") else []

        def add(letter, cost, rest, *row):
            found.append((cost + rest[0], letter + rest[1], row + rest[2]))

        if inserts:
            add("I", 2, best(at, new, inserts - 1), (names[new], ""))
        if at < len(rows):
            role, text, gone, cut = rows[at]
            add("D", 3, best(at + 1, last))
            if not gone:
                add("R", 2 + cut, best(at + 1, new), (names[new], text))
                if role and role[0] in follows[last]:
                    add("K", cut, best(at + 1, role[0]), (role, text))
        return min(found) if found else (10 ** 6, "", ())

    return best(0, "")


def expected(rows):
    """All result columns of one conversation's (turn, role, text) rows in order."""
    seen, marked, count = set(), [], defaultdict(int)
    for _, role, text in rows:
        body = text.rstrip(SPACE)
        fault = ("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
        count[fault] += 1
        marked.append((role, text, fault in ("blank", "duplicate"), int(fault == "truncated")))
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    price, letters, kept = cheapest(tuple(marked))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return (gaps, count["blank"], count["duplicate"], count["truncated"], illegal, price, letters), digest


def made_up(conversations, most=9):
    """Invented chat turns for the test, with every fault."""
    pick = random.Random(4)
    rows = []
    for conv in range(conversations):
        turn = None if pick.random() < 0.2 else 0
        for _ in range(pick.randrange(1, most)):
            rows.append((conv, turn, pick.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                         pick.choice(["One.", "Two!", "Three? \n", "cut off", " \t", "", "Four."])))
            turn = (turn or 0) + pick.choice([1, 1, 1, 2, 5])
    return rows


def test_repairs_match_a_full_search(spark):
    rows = made_up(300)
    odd = [(None, 0, "user", "x."), (900, None, None, None), (901, 3, "user", "word " * 100000 + ".")]
    docs = spark.createDataFrame([r + ("clash", 1) for r in rows + odd], SCHEMA).repartition(5)
    found = repair.diagnose(docs)
    got = {r["conv_id"]: tuple(r)[1:] for r in found.collect()}
    digests = {r["conv_id"]: r["sha256"] for r in repair.conversation_digests(repair.repaired_rows(docs, found)).collect()}
    by_conv = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conv[conv].append((turn, role, text))
    assert set(got) == set(by_conv) | {900, 901}
    for conv, lines in by_conv.items():
        want, digest = expected(lines)
        assert got[conv] == want, lines
        assert digests.get(conv, hashlib.sha256(b"").hexdigest()) == digest
    assert got[900] == (0, 1, 0, 0, 0, 3, "D") and got[901] == (0, 0, 0, 0, 0, 2, "KI")


def test_long_conversations_keep_their_price():
    tables, pick = repair.blocks(), np.random.default_rng(6)
    assert len(tables.vectors) < 100
    for size in (0, 1, 2, 3, 4, 5, 1001):
        symbols = pick.integers(0, 9, size)
        price, letters = tables.repair(symbols)
        vector = repair.FINISH
        for symbol in symbols[::-1].tolist():
            vector = repair.before_row(vector, symbol)
        assert price == vector[repair.START]
        assert len(letters.replace("I", "")) == size


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    found = repair.diagnose(empty)
    assert found.collect() == [] and repair.repaired_rows(empty, found).collect() == []
