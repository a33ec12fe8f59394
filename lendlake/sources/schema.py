"""Declared schemas, keys, widths and code lists of the lending tables.

Every table is read with an explicit ``StructType``; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STR = T.StringType()
_DATE = T.DateType()
_LONG = T.LongType()
_INT = T.IntegerType()
_TS = T.TimestampNTZType()
FEE = T.DecimalType(5, 2)
MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(12, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_MEMBER_COLS = (
    ("member_id", _LONG),
    ("first_name", _STR),
    ("last_name", _STR),
    ("address1", _STR),
    ("address2", _STR),
    ("post_code", _STR),
    ("dob", _DATE),
    ("email", _STR),
    ("telephone", _STR),
    ("username", _STR),
    ("password", _STR),
    ("date_joined", _DATE),
    ("date_left", _DATE),
)

_COPY_COLS = (
    ("item_id", _LONG),
    ("item_title", _STR),
    ("item_type_id", _INT),
    ("author", _STR),
    ("year_of_publication", _INT),
    ("date_added", _DATE),
    ("isbn", _STR),
    ("item_status_id", _INT),
    ("date_removed", _DATE),
)

MEMBERS = _struct(*_MEMBER_COLS)
ARCHIVED_MEMBERS = _struct(*_MEMBER_COLS)
COPIES = _struct(*_COPY_COLS)
LOANS = _struct(
    ("loan_id", _LONG),
    ("member_id", _LONG),
    ("item_id", _LONG),
    ("date_taken_out", _DATE),
    ("due_date", _DATE),
    ("date_returned", _DATE),
    ("overdue_fee", FEE),
)
OVERDUE_FINES = _struct(
    ("overdue_fine_id", _LONG),
    ("loan_id", _LONG),
    ("member_id", _LONG),
    ("overdue_fine", MONEY),
    ("amount_repaid", MONEY),
    ("outstanding_balance", MONEY),
)
REPAYMENTS = _struct(
    ("repayment_id", _LONG),
    ("member_id", _LONG),
    ("overdue_fine_id", _LONG),
    ("amount_repaid", MONEY),
    ("repayment_date", _DATE),
    ("repayment_method_id", _INT),
)

_REQ = (("seq", _LONG), ("requested_at", _TS))
COPY_REQUESTS = _struct(*_REQ, *_COPY_COLS[1:])
MEMBER_APPLICATIONS = _struct(
    *_REQ,
    *[(n, _STR) for n, _ in _MEMBER_COLS[1:]],
)
MEMBER_REQUESTS = _struct(*_REQ, ("action", _STR), *_MEMBER_COLS)
CHECKOUT_REQUESTS = _struct(
    *_REQ,
    ("member_id", _LONG),
    ("item_id", _LONG),
    ("date_taken_out", _DATE),
    ("due_date", _DATE),
    ("date_returned", _DATE),
)
RETURN_REQUESTS = _struct(*_REQ, ("loan_id", _LONG), ("date_returned", _DATE))
PAYMENT_REQUESTS = _struct(
    *_REQ,
    ("member_id", _LONG),
    ("overdue_fine_id", _LONG),
    ("amount_repaid", MONEY),
    ("repayment_date", _DATE),
    ("repayment_method_id", _INT),
)

STATE_TABLES: dict[str, T.StructType] = {
    "members": MEMBERS,
    "archived_members": ARCHIVED_MEMBERS,
    "copies": COPIES,
    "loans": LOANS,
    "overdue_fines": OVERDUE_FINES,
    "repayments": REPAYMENTS,
}

REQUEST_TABLES: dict[str, T.StructType] = {
    "copy_requests": COPY_REQUESTS,
    "member_applications": MEMBER_APPLICATIONS,
    "member_requests": MEMBER_REQUESTS,
    "checkout_requests": CHECKOUT_REQUESTS,
    "return_requests": RETURN_REQUESTS,
    "payment_requests": PAYMENT_REQUESTS,
}

ALL_TABLES: dict[str, T.StructType] = {**STATE_TABLES, **REQUEST_TABLES}

# The key of every state table is its first column.
KEYS: dict[str, str] = {name: s.fieldNames()[0] for name, s in STATE_TABLES.items()}

# Columns that may hold null; every other column of a state table is required.
_OPTIONAL: dict[str, tuple[str, ...]] = {
    "members": ("email", "telephone", "date_left"),
    "archived_members": ("email", "telephone", "date_left"),
    "copies": ("isbn", "date_removed"),
    "loans": ("date_returned", "overdue_fee"),
    "overdue_fines": (),
    "repayments": (),
}
REQUIRED: dict[str, tuple[str, ...]] = {
    name: tuple(c for c in s.fieldNames() if c not in _OPTIONAL[name])
    for name, s in STATE_TABLES.items()
}

# Declared text widths, in characters.
MEMBER_WIDTHS: dict[str, int] = {
    "first_name": 50,
    "last_name": 50,
    "address1": 100,
    "address2": 100,
    "post_code": 20,
    "email": 100,
    "telephone": 20,
    "username": 20,
    "password": 20,
}
COPY_WIDTHS: dict[str, int] = {"item_title": 200, "author": 100, "isbn": 20}
WIDTHS: dict[str, dict[str, int]] = {
    "members": MEMBER_WIDTHS,
    "archived_members": MEMBER_WIDTHS,
    "copies": COPY_WIDTHS,
}

# Fixed code lists of the library.
ITEM_TYPES: dict[int, str] = {1: "Book", 2: "Journal", 3: "DVD", 4: "Other Media"}
ITEM_STATUSES: dict[int, str] = {1: "Available", 2: "On Loan", 3: "Overdue", 4: "Lost/Removed"}
REPAYMENT_METHODS: dict[int, str] = {1: "Cash", 2: "Card"}

AVAILABLE = 1
ON_LOAN = 2
OVERDUE = 3
LOST = 4

# The library's email check, as an SQL LIKE pattern.
EMAIL_PATTERN = "%_@_%._%"

# Late fee charged per calendar day late, and the largest fee a loan can hold.
DAILY_RATE = "0.10"
MAX_LOAN_FEE = "999.99"

# A return dated on this day is the legacy "blank" date and frees no copy.
BLANK_DATE = "1900-01-01"
