"""Token counts of whole texts under a byte-level pair vocabulary, by finite-state machines.

Counting takes two deterministic transducers, both compiled from the tokenizer's file:

* A small one reads character classes and says where the vocabulary's split rule
  starts a new part. Texts are cut into chunks of equal length that are read side by
  side from every state at once; the chunks' maps from first to last state are
  then composed by a parallel prefix scan, which gives each chunk its real first state.
* A large one reads the bytes of a part. Each transition carries the number of tokens
  by which the count of what was read so far changes, so a part's tokens are the sum
  along its path. Its states are compiled when a text first reaches them.

The token that ends a text's coding follows from its last bytes alone: of the tokens that
end there, exactly one may follow the token that ends where it starts. So a state needs to
keep only the starts from which a longer token may still come.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendlake.llm.words import text_bytes
from lendlake.sources.tables import table_path

#: Text read at once, and the states of the large machine that a worker keeps between such blocks.
BLOCK_BYTES = 256 << 10
MOST_STATES = 1 << 17
CHUNK = 64
#: The state of parts that are counted already; it has no way out.
DONE = 1

OTHER, LETTER, NUMBER, SPACE, WHITE, QUOTE, S_T_M_D, R_V, L, E, END = range(11)
(FRESH, LETTERS, NUMBERS, OTHERS, ONE_SPACE, ONE_WHITE, SPACES, WHITES, QUOTED, QUOTED_R, QUOTED_L) = range(11)
_BEGINS = {OTHER: OTHERS, LETTER: LETTERS, NUMBER: NUMBERS, SPACE: ONE_SPACE, WHITE: ONE_WHITE, QUOTE: QUOTED,
           S_T_M_D: LETTERS, R_V: LETTERS, L: LETTERS, E: LETTERS}
_KIND = {OTHER: OTHERS, QUOTE: OTHERS, NUMBER: NUMBERS, LETTER: LETTERS, S_T_M_D: LETTERS, R_V: LETTERS, L: LETTERS,
         E: LETTERS}


def split_step(state: int, kind: int) -> tuple[int, bool, bool]:
    """(next state, whether a part starts at this character, and at the one before).

    Parts are an apostrophe with s, t, m, d, re, ve or ll; a run of letters, of
    numbers or of other signs with one space before it; and white space, whose last
    character stays apart where something follows.
    """
    if kind == END:
        return FRESH, False, state in (QUOTED_R, QUOTED_L)
    if state == QUOTED and kind in (S_T_M_D, R_V, L):
        return {S_T_M_D: FRESH, R_V: QUOTED_R, L: QUOTED_L}[kind], False, False
    if (state, kind) in ((QUOTED_R, E), (QUOTED_L, L)):
        return FRESH, False, False
    if state in (QUOTED_R, QUOTED_L):
        after, here, _ = split_step(LETTERS, kind)
        return after, here, True
    if state in (ONE_SPACE, ONE_WHITE, SPACES, WHITES):
        if kind in (SPACE, WHITE):
            return SPACES if kind == SPACE else WHITES, False, False
        apart = state in (SPACES, WHITES)
        if state in (ONE_SPACE, SPACES):
            return _KIND[kind], False, apart
        return _BEGINS[kind], True, apart
    if _KIND.get(kind) == (OTHERS if state == QUOTED else state):
        return _KIND[kind], False, False
    return _BEGINS[kind], True, False


_STEPS = [split_step(state, kind) for state in range(11) for kind in range(11)]
NEXT = np.array([after for after, _, _ in _STEPS], np.uint8)
STARTS = np.array([here + 2 * before for _, here, before in _STEPS], np.uint8)


def part_starts(kinds: np.ndarray) -> np.ndarray:
    """Where the split rule starts a part, for character classes of texts that each end with ``END``."""
    chunks = np.full((-(-len(kinds) // CHUNK), CHUNK), END, np.uint8)
    chunks.reshape(-1)[:len(kinds)] = kinds
    columns = np.ascontiguousarray(chunks.T)
    maps = np.tile(np.arange(11, dtype=np.uint8), (len(chunks), 1))
    for column in columns:
        maps = NEXT[maps * np.uint8(11) + column[:, None]]
    reach = 1
    while reach < len(maps):
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), axis=1)
        reach *= 2
    state = np.concatenate([[np.uint8(FRESH)], maps[:-1, FRESH]])
    marks = np.empty_like(columns)
    for mark, column in zip(marks, columns):
        at = state * np.uint8(11) + column
        mark[:] = STARTS[at]
        state = NEXT[at]
    marks = marks.T.reshape(-1)[:len(kinds)]
    starts = marks & 1 != 0
    starts[:-1] |= marks[1:] & 2 != 0
    return starts


def character_classes(splitter) -> np.ndarray:
    """The class of every code point, as the tokenizer's own split rule sees it."""
    points = [c for c in range(0x21, 0x110000) if not 0xD800 <= c < 0xE000]
    kinds = np.zeros(0x110000, np.uint8)
    at = np.array(points)
    for _, (first, last) in splitter.pre_tokenize_str("".join(map(chr, points))):
        sample = chr(points[first])
        probes = {LETTER: "b", NUMBER: "1", OTHER: "!"}
        kinds[at[first:last]] = next((kind for kind, before in probes.items()
                                      if len(splitter.pre_tokenize_str(before + sample)) == 1), WHITE)
    for kind, signs in ((WHITE, "\t\n\v\f\r"), (SPACE, " "), (QUOTE, "'"), (S_T_M_D, "stmd"), (R_V, "rv"), (L, "l"), (E, "e")):
        kinds[[ord(c) for c in signs]] = kind
    return kinds


class PairCounter:
    """The transducer over bytes, compiled as texts come back to its states.

    ``merges`` are pairs of byte strings in the order in which they are joined. A
    transition is compiled when it is taken a second time; a part that takes one for the first
    time, as random strings do, is counted to its end byte by byte by the same rule.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.rank = {pair: k for k, pair in reversed(list(enumerate(merges)))}
        self.follows: dict[tuple[bytes | None, bytes], bool] = {}
        tokens = {a + b for a, b in merges} | {bytes([b]) for b in range(256)}
        tokens = {t for t in tokens if self.coded(t) == [t]}
        longer = {t[:k] for t in tokens for k in range(1, len(t))}
        #: Byte strings that are tokens (1), begin a longer one (2), or both (3).
        self.known = {t: (t in tokens) + 2 * (t in longer) for t in tokens | longer}
        self._clear()

    def _clear(self) -> None:
        first = (b"", ((0, None, 0),))
        self.states, self.number, self.taken = [first, None], {first: 0}, set()
        self.table = np.full(1 << 18, -1, np.int32)
        self.table[DONE << 8:(DONE + 1) << 8] = 64 << 24 | DONE

    def coded(self, text: bytes) -> list[bytes]:
        """The tokens of ``text``: of its bytes, the pair that comes first in the vocabulary is joined each time."""
        parts = [text[k:k + 1] for k in range(len(text))]
        while len(parts) > 1:
            pair = min(zip(parts, parts[1:]), key=lambda p: self.rank.get(p, len(self.rank)))
            if pair not in self.rank:
                break
            joined, k = [], 0
            while k < len(parts):
                both = k + 1 < len(parts) and (parts[k], parts[k + 1]) == pair
                joined.append(parts[k] + parts[k + 1] if both else parts[k])
                k += 1 + both
            parts = joined
        return parts

    def _may_follow(self, before: bytes | None, token: bytes) -> bool:
        known = before is None or self.coded(before + token) == [before, token]
        if len(self.follows) > 4 * MOST_STATES:
            self.follows.clear()
        self.follows[before, token] = known
        return known

    def _read(self, text: bytes, end: int, starts: list) -> tuple[list, int]:
        """Reads ``text`` from ``end`` on; ``starts`` are (where, token that ends there, tokens up to there)."""
        known, follows, total = self.known, self.follows, 0
        for end in range(end + 1, len(text) + 1):
            last, live = b"", []
            for start in starts:
                piece = text[start[0]:end]
                kind = known.get(piece, 0)
                if kind & 1:
                    fits = follows.get((start[1], piece))
                    if self._may_follow(start[1], piece) if fits is None else fits:
                        last, total = piece, start[2] + 1
                if kind & 2:
                    live.append(start)
            live.append((end, last, total))
            starts = live
        return starts, total

    def _rest(self, at: int, rest: bytes) -> int:
        """The change in tokens from one state to the part's end."""
        tail, starts = self.states[at >> 8]
        return self._read(tail + rest, len(tail), starts)[1]

    def _compile(self, at: int) -> int:
        """The table's entry for one state and byte: the change in tokens above, the next state below."""
        tail, starts = self.states[at >> 8]
        tail += bytes([at & 255])
        live, change = self._read(tail, len(tail) - 1, starts)
        cut = live[0][0]
        state = (tail[cut:], tuple((start - cut, before, tokens - change) for start, before, tokens in live))
        number = self.number.get(state)
        if number is None:
            number = self.number[state] = len(self.states)
            self.states.append(state)
            if len(self.states) << 8 > len(self.table):
                self.table = np.concatenate([self.table, np.full(len(self.table), -1, np.int32)])
        self.table[at] = change + 64 << 24 | number
        return int(self.table[at])

    def count(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each part ``raw[start:end]``; all parts are read side by side, longest first."""
        if len(self.states) > MOST_STATES or len(self.taken) > 8 * MOST_STATES:
            self._clear()
        order = np.argsort(starts - ends, kind="stable")
        at, stops = starts[order], ends[order]
        state, tokens = np.zeros(len(at), np.int32), np.zeros(len(at), np.int32)
        longer = len(at) - np.cumsum(np.bincount(stops - at))
        for k in range(len(longer) - 1):
            n = int(longer[k])
            where = state[:n] << 8 | raw[at[:n] + k]
            step = self.table[where]
            unknown = np.flatnonzero(step < 0)
            if len(unknown):
                new, first, back, times = np.unique(where[unknown], return_index=True, return_inverse=True,
                                                    return_counts=True)
                known = np.full(len(new), 64 << 24 | DONE, np.int32)
                for u, (w, often) in enumerate(zip(new.tolist(), times.tolist())):
                    if often > 1 or w in self.taken:
                        known[u] = self._compile(w)
                    else:
                        self.taken.add(w)
                        part = unknown[first[u]]
                        tokens[part] += self._rest(w, raw[at[part] + k:stops[part]].tobytes())
                step[unknown] = known[back]
            tokens[:n] += (step >> 24) - 64
            state[:n] = step & 0xFFFFFF
        counts = np.empty(len(at), np.int64)
        counts[order] = tokens
        return counts


class TokenCounter:
    """Counts tokens as the byte-level tokenizer in the JSON text ``description`` does."""

    def __init__(self, description: str):
        from tokenizers import pre_tokenizers

        parsed = json.loads(description)
        split, model = parsed["pre_tokenizer"] or {}, parsed["model"]
        plain = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
                 and model["type"] == "BPE" and not parsed["normalizer"] and not model.get("ignore_merges")
                 and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parsed["added_tokens"]))
        if not plain:
            raise ValueError("only byte-level pair vocabularies without a normalizer can be counted")
        splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.kinds = character_classes(splitter)
        # A byte's sign in the file: printable Latin-1 signs stand for themselves, the others follow from 256 on.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in own]
        byte = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.pairs = PairCounter([(bytes(byte[c] for c in a), bytes(byte[c] for c in b)) for a, b in pairs])
        specials = sorted((t["content"].encode() for t in parsed["added_tokens"]), key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, specials))) if specials else None

    def _blocks(self, raw: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Cuts between rows, or in long texts before a single space, where a part starts anyway."""
        at = 0
        while at < len(raw):
            goal = at + BLOCK_BYTES
            end = int(rows[min(np.searchsorted(rows, goal), len(rows) - 1)])
            while goal < end:
                near = raw[goal:min(goal + BLOCK_BYTES, end)]
                white = (near == 32) | (near >= 128) | (near < 32)
                cut = np.flatnonzero((near[1:-1] == 32) & ~white[:-2] & ~white[2:])
                if len(cut):
                    end = goal + 1 + int(cut[0])
                goal += BLOCK_BYTES
            yield at, end
            at = end

    def count(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(bytes, tokens) of each text; nulls count as empty."""
        raw, rows = text_bytes(column)
        tokens = np.zeros(len(rows) - 1, np.int64)
        found = [m.span() for m in self.special.finditer(raw)] if self.special else []
        found = [(a, b) for a, b in found if np.searchsorted(rows, a, "right") == np.searchsorted(rows, b, "left")]
        special = np.array(found, np.int64).reshape(-1, 2)
        borders = np.unique(np.concatenate([rows, special.ravel()]))
        for start, end in self._blocks(raw, borders):
            block = raw[start:end]
            inner = borders[np.searchsorted(borders, start, "right"):np.searchsorted(borders, end)] - start
            at, code = code_points(block)
            kinds = np.insert(self.kinds[code], np.searchsorted(at, inner), END)
            begins = at[part_starts(np.append(kinds, END))[:-1][kinds != END]]
            counts = self.pairs.count(block, begins, np.append(begins[1:], len(block)))
            apart = np.isin(begins + start, special[:, 0]) if len(special) else np.zeros(len(begins), bool)
            if apart.any():
                inside = np.searchsorted(special[:, 0], begins + start, "right") - 1
                counts[(inside >= 0) & (begins + start < special[inside, 1])] = 0
                counts[apart] = 1
            np.add.at(tokens, np.searchsorted(rows, begins + start, "right") - 1, counts)
        return np.diff(rows), tokens


def code_points(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each character of UTF-8 bytes starts, and its code point."""
    at = np.flatnonzero(raw & 0xC0 != 0x80)
    code = raw[at].astype(np.int32)
    wide = np.flatnonzero(code >= 0x80)
    if len(wide):
        lead, place = code[wide], at[wide]
        padded = np.concatenate([raw, np.zeros(3, np.uint8)])
        value = np.where(lead >= 0xF0, lead & 7, np.where(lead >= 0xE0, lead & 15, lead & 31))
        for k, least in ((1, 0), (2, 0xE0), (3, 0xF0)):
            value = np.where(lead >= least, value << 6 | padded[place + k] & 63, value)
        code[wide] = value
    return at, code


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every whole text.

    ``tokenizer`` is the JSON file of a byte-level pair vocabulary; it is read and
    compiled once on the driver. Counts equal those of the file's library without added special tokens:
    a special token's own string inside a text is one token. ``over_limit`` says
    whether a text has more than ``limit`` tokens. A null or empty text has none. Rows
    that repeat an id are each counted. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(f.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value
        for batch in batches:
            if batch.num_rows:
                size, tokens = counter.count(batch["text"])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(size), pa.array(tokens), pa.array(tokens > limit)],
                                                 ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_counted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
