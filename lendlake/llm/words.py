"""Word hashes of whole Arrow batches of text, computed with NumPy inside tasks.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``. All separators
are ASCII, so words are found on the UTF-8 bytes without decoding. Hashes are
64-bit and depend on the words alone, never on the batch or the machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text worked on at once. Each byte takes some 50 bytes of memory on the way.
SLICE_BYTES = 256 << 10
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PRIME = (1 << 31) - 1
_PRIME_BASE = 1_103_515_245


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * _ODD
    x = x ^ (x >> np.uint64(29))
    x = x * _BASE
    return x ^ (x >> np.uint64(32))


BYTE = mix(np.arange(1, 257, dtype=np.uint64))
BYTE_LOWER = BYTE.copy()
BYTE_LOWER[65:91] = BYTE[97:123]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
                         .astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each row's offset in them; nulls count as empty."""
    filled = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """Words of each row of a text column.

    ``offsets[r]:offsets[r + 1]`` are the words of row ``r`` in ``starts``,
    ``ends`` (byte positions in ``raw``) and ``hashes``. ``gaps`` says for each byte
    value whether it separates words, if that is not white space.
    """

    def __init__(self, column: pa.Array, lower: bool = False, gaps: np.ndarray | None = None):
        self.raw, rows = text_bytes(column)
        self.row_bytes = rows
        n = len(self.raw)
        gap = (IS_SPACE if gaps is None else gaps)[self.raw]
        begins = np.ones(n + 1, dtype=bool)
        begins[1:n] = gap[:-1] if n else True
        begins[rows] = True
        self.starts = np.flatnonzero(begins[:n] & ~gap)
        stops = np.ones(n + 1, dtype=bool)
        stops[:n] = gap
        stops[rows] = True
        self.ends = np.flatnonzero(stops[1:] & ~gap) + 1
        self.offsets = np.searchsorted(self.starts, rows)
        table = BYTE_LOWER if lower else BYTE
        self.hashes = spans_hash(table[self.raw], self.starts, self.ends)


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values in each span, from running sums over all of them.

    Powers modulo 2^64 alone give one hash to certain long texts of two letters
    whatever the base, so a second sum modulo a prime tells those apart.
    """
    n = len(values)
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse, prime_powers, prime_inverse = _powers(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers, out=total[1:])
    whole = (total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)
    np.cumsum(_fold((values & np.uint64(_PRIME)) * prime_powers), out=total[1:])
    rest = (total[ends] - total[starts]) % np.uint64(_PRIME) * prime_inverse[starts] % np.uint64(_PRIME)
    return mix(whole ^ mix(rest + np.uint64(1)))


def _fold(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, up to one multiple of it and a bit more."""
    return (x & np.uint64(_PRIME)) + (x >> np.uint64(31))


_KEPT: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the two bases and of their inverses, kept for the next slices."""
    if _KEPT and len(_KEPT[0]) >= n:
        return [held[:n] for held in _KEPT]
    size = max(n, SLICE_BYTES)
    made = []
    for base in (_BASE, _INVERSE):
        held = np.full(size, base, np.uint64)
        held[0] = 1
        made.append(np.multiply.accumulate(held, out=held))
    for base in (_PRIME_BASE, pow(_PRIME_BASE, -1, _PRIME)):
        held = np.ones(size, np.uint64)
        done = 1
        while done < size:
            more = min(done, size - done)
            held[done:done + more] = held[:more] * np.uint64(pow(base, done, _PRIME)) % np.uint64(_PRIME)
            done += more
        made.append(held)
    if n <= 2 * SLICE_BYTES:
        _KEPT[:] = made
    return [held[:n] for held in made]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive items from each position on.

    The last ``size - 1`` positions have no whole window and are left out;
    windows across rows must be left out by the caller.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    at = np.arange(count)
    return spans_hash(hashes, at, at + size)


def smallest_in_windows(keys: np.ndarray, size: int) -> np.ndarray:
    """The smallest key among the ``size`` keys from each position on."""
    held, span = keys, 1
    while span * 2 <= size:
        held = np.minimum(held[:-span], held[span:])
        span *= 2
    rest = size - span
    return np.minimum(held[:-rest], held[rest:]) if rest else held
