"""Column expressions shared by the library's jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed down where the scan allows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.sources import schema as S



def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def simple_lower(c: str | Column) -> Column:
    """Lower-casing one character at a time.

    Spark's ``lower`` follows Java, which lower-cases a word-final capital
    sigma to the final form and a dotted capital I to two characters; the
    library's keys use the simple, context-free mapping of each character.
    """
    return F.lower(F.translate(col(c), "\u03a3\u0130", "\u03c3i"))


def norm(c: str | Column) -> Column:
    """Comparison form of a title, author or email: lower-cased, trailing spaces removed."""
    return simple_lower(F.rtrim(col(c)))


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, a space, last name; a missing part counts as empty text."""
    return F.concat(F.coalesce(col(first), F.lit("")), F.lit(" "), F.coalesce(col(last), F.lit("")))


def email_ok(c: str | Column = "email") -> Column:
    """True when the text matches the library's email pattern (null stays null)."""
    return col(c).like(S.EMAIL_PATTERN)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from ``start`` to ``end``."""
    return F.datediff(col(end), col(start))


def fee_for_days(days: Column) -> Column:
    """Exact late fee for a number of days: days x 0.10 as a decimal."""
    return days.cast("decimal(10,0)") * F.lit(Decimal(S.DAILY_RATE))


def loan_fee(days: Column) -> Column:
    """Late fee stored on a loan, decimal(5,2); null when it would overflow."""
    return F.when(fee_for_days(days) <= F.lit(Decimal(S.MAX_LOAN_FEE)),
                  fee_for_days(days).cast(S.FEE))


def micros(c: str | Column) -> Column:
    """Microseconds from 1970 to a local time, the same in every session time zone."""
    t = col(c)
    seconds = F.datediff(t, F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECONDS"), t) * 1_000_000).cast("long")


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def age_years(dob: str | Column, day: str | Column) -> Column:
    """Whole years completed between ``dob`` and ``day``.

    A birthday on ``day`` counts; a 29 February birthday is reached on
    1 March in years without one.
    """
    d, b = col(day), col(dob)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def iso_date(text: str | Column) -> Column:
    """Date from text written as YYYY-MM-DD after trimming spaces; null otherwise."""
    t = F.trim(col(text))
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(t, "yyyy-MM-dd"))


def type_name(c: str | Column = "item_type_id") -> Column:
    return _code_name(col(c), S.ITEM_TYPES)


def status_name(c: str | Column = "item_status_id") -> Column:
    return _code_name(col(c), S.ITEM_STATUSES)


def method_name(c: str | Column = "repayment_method_id") -> Column:
    return _code_name(col(c), S.REPAYMENT_METHODS)


def _code_name(c: Column, codes: dict[int, str]) -> Column:
    expr = None
    for code, name in codes.items():
        cond = c == F.lit(code)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def is_known(c: str | Column, codes: dict[int, str]) -> Column:
    return col(c).isin(list(codes))


def like_pattern_regex(term: str) -> str:
    """Java regular expression for ``'%' + term + '%'`` under the library's LIKE rules.

    ``%`` is any run of characters, ``_`` one character, ``[abc]`` / ``[a-c]``
    one character of a set and ``[^abc]`` one outside it; every other
    character, a backslash included, is literal.  The result is used with
    ``rlike``, which matches anywhere in the text, as the surrounding ``%`` do.
    """
    out: list[str] = ["(?s)"]
    i, n = 0, len(term)
    while i < n:
        ch = term[i]
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[" and "]" in term[i + 1:]:
            end = term.index("]", i + 1)
            body = term[i + 1:end]
            neg = body.startswith("^")
            if neg:
                body = body[1:]
            cls = []
            for j, b in enumerate(body):
                if b == "-" and 0 < j < len(body) - 1:
                    cls.append("-")
                elif b.isalnum():
                    cls.append(b)
                else:
                    cls.append("\\" + b)
            out.append("[" + ("^" if neg else "") + "".join(cls) + "]" if cls else "(?!)")
            i = end
        else:
            out.append(_quote(ch))
        i += 1
    return "".join(out)


def _quote(ch: str) -> str:
    return ch if ch.isalnum() or ch == " " else "\\" + ch if ch.isascii() else ch


def _simple_lower_char(ch: str) -> str:
    """One character in lower case, as :func:`simple_lower` maps it."""
    return "i" if ch == "\u0130" else ch.lower()


def title_matches(title: str | Column, term: str | None) -> Column:
    """Case-insensitive LIKE match of ``'%' + term + '%'`` against a title."""
    if term is None:
        return F.lit(False)
    if term == "":
        return col(title).isNotNull()
    return simple_lower(col(title)).rlike(like_pattern_regex("".join(map(_simple_lower_char, term))))
