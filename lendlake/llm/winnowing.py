"""Document fingerprints by winnowing, in DataFrame functions only.

Every run of ``gram`` consecutive words is hashed, and of each ``window``
neighbouring hashes the smallest is kept, the rightmost of equals. Two texts that
share ``window + gram - 1`` consecutive words therefore share a mark. A mark holds
the hash in its upper bits and the position, counted down, in its lower ones, so
the smallest mark is the smallest hash and then the rightmost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
PLACE_BITS = 26


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _joined(items: Column, count: int, step: int, combine) -> Column:
    """At each position, ``combine`` of ``count`` items ``step`` apart from there on."""
    return _bound(items, lambda a: F.transform(
        a, lambda x, i: combine(x, *(F.get(a, i + k * step) for k in range(1, count)))))


def _smallest(marks: Column, window: int) -> Column:
    """The smallest mark of each whole window; of all marks if there are fewer."""
    least, span = marks, 1
    while span < window:
        times = min(4, -(-window // span))
        step = min(span, (window - span) // (times - 1)) if times > 1 else span
        least = _joined(least, times, step, F.least)
        span += step * (times - 1)
    return _bound(least, lambda a: F.slice(a, F.lit(1), F.greatest(F.lit(1), F.size(a) - (window - 1))))


def marks(text: str, gram: int = 5, window: int = 16) -> Column:
    """The text's marks in order of position, as an array of longs.

    Words are separated by space and ``\\t\\n\\v\\f\\r``. Texts with fewer than ``gram``
    words have marks of shorter runs; null, empty and blank texts share one mark.
    Positions are exact up to 67 million words.
    """
    last = (1 << PLACE_BITS) - 1
    words = F.split(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACES)), "[\\x20\\x09-\\x0D]+")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    grams = _bound(hashed, lambda a: F.transform(
        a, lambda x, i: F.shiftleft(F.shiftrightunsigned(
            F.xxhash64(x, *(F.get(a, i + k) for k in range(1, gram))), PLACE_BITS), PLACE_BITS)
        .bitwiseOR(F.lit(last).cast("long") - i)))
    whole = _bound(grams, lambda a: F.slice(a, F.lit(1), F.greatest(F.lit(1), F.size(a) - (gram - 1))))
    return F.array_distinct(_smallest(whole, window))


def hashes(fingerprint: str) -> Column:
    """The distinct hashes of an array of marks."""
    return F.array_distinct(F.transform(fingerprint, lambda m: F.shiftrightunsigned(m, PLACE_BITS)))


def positions(fingerprint: str) -> Column:
    """The word at which each mark's run begins, counted from 0."""
    last = (1 << PLACE_BITS) - 1
    return F.transform(fingerprint, lambda m: F.lit(last).cast("long") - m.bitwiseAND(F.lit(last).cast("long")))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as one string: its hashes in order, in hexadecimal."""
    return F.array_join(F.transform(fingerprint, lambda m: F.lower(F.hex(F.shiftrightunsigned(m, PLACE_BITS)))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all hashes of two arrays of them, 0 to 1."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)
