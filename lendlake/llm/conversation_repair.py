"""Cheapest repair of conversations whose turns no longer alternate.

A sound conversation is empty, or pairs of a user and an assistant turn with at most one
system turn before them. Rows may be kept, given another role, deleted, or new empty
ones inserted, each at a price. What matters of the rows that follow is a vector: the price
of finishing from each place in that grammar. Less its smallest entry, only a few
such vectors exist, so the step over every block of four rows is worked out beforehand and
a conversation is read from its end by one table lookup a block. The edits are then chosen from
the front: each block is expanded backward from the vector behind it, and of equally
cheap edits the first by letter is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
BLOCK = 4
RETAG, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: Where a user or assistant turn leads from each place; only one of them fits.
TURN = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
ROLE = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
#: Where a row leads if it is kept, by the first letter of its role.
KEEP = {"s": {START: AFTER_SYSTEM}, "a": {AFTER_USER: AFTER_ASSISTANT},
        "u": {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_ASSISTANT: AFTER_USER}, "": {}}
#: A row's symbol: its role's place here, 4 more if it is cut off, or 8 if it must go.
INITIALS = ("s", "u", "a", "")
MUST_GO, SYMBOLS = 8, 9
FINISH = (0, 2 * INSERT, INSERT, 0)

Vector = tuple[int, ...]


def edits(symbol: int, place: int) -> list[tuple[str, int, int]]:
    """(letter, price, next place) of what can be done with a row, by letter."""
    found = [("D", DELETE, place)]
    if symbol != MUST_GO:
        extra = CUT_OFF if symbol >= 4 else 0
        after = KEEP[INITIALS[symbol % 4]].get(place)
        if after is not None:
            found.append(("K", extra, after))
        found.append(("R", RETAG + extra, TURN[place]))
    return found


@cache
def before_row(behind: Vector, symbol: int) -> Vector:
    """The price of finishing from each place before a row, given those behind it."""
    price = [min(cost + behind[after] for _, cost, after in edits(symbol, place)) for place in range(4)]
    for _ in range(3):
        price = [min(price[place], INSERT + price[TURN[place]]) for place in range(4)]
    return tuple(price)


class Blocks:
    """Steps over single rows and over every block of rows, between normalised vectors."""

    def __init__(self):
        self.vectors, steps, costs = [FINISH], [], []
        for vector in self.vectors:
            for symbol in range(SYMBOLS):
                price = before_row(vector, symbol)
                least = min(price)
                normal = tuple(p - least for p in price)
                if normal not in self.vectors:
                    self.vectors.append(normal)
                steps.append(self.vectors.index(normal))
                costs.append(least)
        self.row_step = np.array(steps).reshape(-1, SYMBOLS)
        self.row_cost = np.array(costs).reshape(-1, SYMBOLS)
        # A block's number has its first row as the leading digit; rows are read from the last on.
        step, cost = self.row_step, self.row_cost
        for _ in range(BLOCK - 1):
            cost = np.stack([cost + self.row_cost[step, s] for s in range(SYMBOLS)], axis=1).reshape(len(step), -1)
            step = np.stack([self.row_step[step, s] for s in range(SYMBOLS)], axis=1).reshape(len(step), -1)
        self.step, self.cost = step.tolist(), cost.tolist()
        self.expand = cache(self._expand)

    def _expand(self, behind: int, block: int, place: int) -> tuple[str, int]:
        """The edits of one block from ``place`` on, and where they lead."""
        rows = [block // SYMBOLS ** k % SYMBOLS for k in range(BLOCK)]
        vectors = [self.vectors[behind]]
        for symbol in rows:
            vectors.append(before_row(vectors[-1], symbol))
        letters = ""
        for k in range(BLOCK - 1, -1, -1):
            while True:
                left = vectors[k + 1][place]
                options = [(letter, after) for letter, cost, after in edits(rows[k], place) if cost + vectors[k][after] == left]
                if INSERT + vectors[k + 1][TURN[place]] == left:
                    options.append(("I", TURN[place]))
                letter, place = min(options)
                letters += letter
                if letter != "I":
                    break
        return letters, place

    def repair(self, symbols: np.ndarray) -> tuple[int, str]:
        """(price, edits by letter) of the cheapest repair of one conversation's rows.

        Rows that must go are put in front to fill the first block; their deletions are taken off again.
        """
        fill = -len(symbols) % BLOCK
        filled = np.concatenate([np.full(fill, MUST_GO), symbols]).reshape(-1, BLOCK)
        blocks = (filled @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)).tolist()
        vector, total, behind = 0, 0, []
        for block in reversed(blocks):
            behind.append(vector)
            total += self.cost[vector][block]
            vector = self.step[vector][block]
        total += self.vectors[vector][START]
        place, letters = START, []
        for block in blocks:
            found, place = self.expand(behind.pop(), block, place)
            letters.append(found)
        while FINISH[place]:
            letters.append("I")
            place = TURN[place]
        return total - DELETE * fill, "".join(letters)[fill:]


@cache
def blocks() -> Blocks:
    return Blocks()


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _rows(conversations: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return (conversations.where("conv_id is not null")
            .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                    F.unhex(F.md5(text)).alias("digest")))


def _diagnose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from rows in order; a byte per row of the current one is kept."""
    tables = blocks()
    held, conv, first, last = bytearray(), None, None, None
    done: list[tuple] = []

    def finish() -> None:
        codes = np.frombuffer(bytes(held), np.uint8)
        price, letters = tables.repair((codes & 15).astype(np.int64))
        turns = int((codes >> 5 & 1).sum())
        gone, twice = codes & 15 == MUST_GO, codes & 64 != 0
        done.append((conv, 0 if first is None else last - first + 1 - turns, int((gone & ~twice).sum()), int(twice.sum()),
                     int(((codes & 15) // 4 == 1).sum()), int((codes >> 4 & 1).sum()), price, letters))

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    types = [pa.int64()] * 7 + [pa.string()]

    def output() -> pa.RecordBatch:
        columns = zip(*done) if done else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["conv_id"].to_numpy()
        codes = batch["code"].to_numpy().astype(np.uint8)
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        for start, end in zip(cuts, cuts[1:]):
            if held and ids[start] != conv:
                finish()
                held, first = bytearray(), None
            conv = int(ids[start])
            held += codes[start:end].tobytes()
            turns = batch["turn"].slice(start, end - start).drop_null()
            if len(turns):
                first, last = turns[0].as_py() if first is None else first, turns[-1].as_py()
        yield output()
        done.clear()
    if held:
        finish()
        yield output()


def diagnose(conversations: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation.

    ``conversations`` has conv_id, turn, role and text. Rows are taken by turn, those without
    one first, and within a turn by role and the text's digest. Returns (conv_id, gaps, blank,
    duplicate, truncated, illegal, cost, audit): ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours whose roles may not follow each other; each row counts
    for its first fault, being blank, a repeat of an earlier role and text, or cut off before
    a full stop, exclamation or question mark. ``audit`` has one letter per edit in order:
    K keeps a row, R gives it the role user or assistant (2), D deletes it (3), I inserts
    an empty row (2); blank and repeated rows must go, and each cut-off row left costs 1.

    Null roles and texts count as empty. Rows without a conv_id are left out; other columns are
    ignored. A task keeps one byte for each row of the conversation it reads, and no text.
    """
    rest = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    light = _rows(conversations).select(
        "conv_id", "turn", "role", "digest", (rest == "").alias("blank"),
        (~F.substring(rest, -1, 1).isin(".", "!", "?")).alias("cut")).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    marked = light.withColumn("twice", ~F.col("blank") & (F.row_number().over(copies) > 1))
    order = Window.partitionBy("conv_id").orderBy(*_order())
    initial = F.substring("role", 1, 1)
    earlier = F.lag(initial).over(order)
    symbol = (F.when(F.col("blank") | F.col("twice"), MUST_GO)
              .otherwise(F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
                         + F.when(F.col("cut"), 4).otherwise(0)))
    illegal = earlier.isNotNull() & ~F.concat(earlier, initial).isin("su", "ua", "au")
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))
    code = symbol + F.when(illegal, 16).otherwise(0) + F.when(new_turn, 32).otherwise(0) + F.when(F.col("twice"), 64).otherwise(0)
    return marked.select("conv_id", "turn", code.cast("int").alias("code")).mapInArrow(
        _diagnose, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows after repair; each conversation's edits come before its rows."""
    conv, letters, at, place, position = None, "", 0, START, 0
    out: list[tuple] = []

    def add(role: str, text: str, after: int) -> None:
        nonlocal place, position
        out.append((conv, position, role, text))
        place, position = after, position + 1

    def insert() -> None:
        nonlocal at
        while letters[at:at + 1] == "I":
            add(ROLE[TURN[place]], "", TURN[place])
            at += 1

    def output() -> pa.RecordBatch:
        columns = zip(*out) if out else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                          ["conv_id", "position", "role", "text"])

    for batch in batches:
        for row, edited, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "row", "role", "text"))):
            insert()
            if not edited:
                conv, letters, at, place, position = row, text, 0, START, 0
                continue
            letter, at = letters[at], at + 1
            if letter == "K":
                add(role, text, KEEP[role[:1]][place])
            elif letter == "R":
                add(ROLE[TURN[place]], text, TURN[place])
        yield output()
        out.clear()
    insert()
    yield output()


def repaired_rows(conversations: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of the conversations after the edits of ``diagnosis``.

    Positions count from 0. A conversation's rows lie together and in order in one partition, and
    pass through a task one batch at a time. Conversations of which nothing is left have no row.
    """
    edits_first = diagnosis.select("conv_id", F.lit(0).alias("row"), F.lit(None).cast("long").alias("turn"),
                                   F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(None).cast("binary").alias("digest"))
    rows = _rows(conversations).select("conv_id", F.lit(1).alias("row"), F.col("turn").cast("long").alias("turn"), "role", "text", "digest")
    return (edits_first.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "row", *_order())
            .select("conv_id", "row", "role", "text")
            .mapInArrow(_apply, "conv_id long, position long, role string, text string"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    conv, running, done = None, None, []
    for batch in batches:
        for row, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
            if running is None or row != conv:
                if running is not None:
                    done.append((conv, running.hexdigest()))
                conv, running = row, hashlib.sha256(f"{role}:{text}".encode())
            else:
                running.update(f"\n{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())],
                                         ["conv_id", "sha256"])
        done = []
    if running is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([running.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the ``role:text`` lines of :func:`repaired_rows`, read in their order without a shuffle."""
    return repaired.mapInArrow(_digests, "conv_id long, sha256 string")
