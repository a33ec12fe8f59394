"""Archiving departed members and preparing a database load: whole tables, laws and small cases."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from lendlake.plans import database_load, departures, quality
from lendlake.sources import schema as S
from lendlake.sources.tables import Library
from oracle import assert_same


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _library(spark, **rows):
    return Library(spark, None, {t: spark.createDataFrame(rows.get(t, []), s) for t, s in S.STATE_TABLES.items()})


def _member(member_id, email=None, left=None, **changes):
    # A made-up member record.
    values = dict(member_id=member_id, first_name="A", last_name="B", address1="1 Road", address2="Town", dob=dt.date(1990, 1, 1),
                  post_code="AB1", email=email, telephone=None, username="u", password="p",
                  date_joined=dt.date(2020, 1, 1), date_left=left) | changes
    return tuple(values[c] for c in S.MEMBERS.fieldNames())


def _loan(loan_id, member_id, returned=dt.date(2020, 2, 1), item_id=1):
    return loan_id, member_id, item_id, dt.date(2020, 1, 1), dt.date(2020, 1, 20), returned, None


def _fine(fine_id, loan_id, member_id, repaid="2.00"):
    return fine_id, loan_id, member_id, Decimal("2.00"), Decimal(repaid), Decimal("0.00")


def _repayment(repayment_id, member_id, fine_id):
    values = dict(repayment_id=repayment_id, member_id=member_id, overdue_fine_id=fine_id, amount_repaid=Decimal("2.00"),
                  repayment_date=dt.date(2020, 3, 1), repayment_method_id=1)
    return tuple(values[c] for c in S.REPAYMENTS.fieldNames())


def test_archive_matches_sql(spark, medium):
    assert_same(departures.archive_departed_members(Library.open(spark, medium)).result,
                departures.ARCHIVE_DEPARTED_MEMBERS_SQL, medium)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_rows_kept_and_moved_are_the_old_rows(spark, request, scale):
    lib = Library.open(spark, request.getfixturevalue(scale))
    out = departures.archive_departed_members(lib)
    for table in ("loans", "overdue_fines", "repayments"):
        assert _rows(out.tables[table]) + _rows(out.extra[f"history/{table}"]) == _rows(lib[table])
    new = lib.replace(**out.tables)
    before, after = (quality.check_foreign_keys(x) for x in (lib, new))
    assert not _rows(after) - _rows(before)
    assert new.members.count() + new.archived_members.count() == lib.members.count() + lib.archived_members.count()


def test_who_may_leave(spark):
    left = dt.date(2024, 5, 1)
    members = [_member(i, left=left) for i in range(1, 10)] + [
        _member(10, "x@mail.org", left), _member(11, "X@mail.org ", left), _member(12, "old@mail.org", left),
        _member(13), _member(14, left=dt.date(2025, 1, 2))]
    lib = _library(
        spark, members=members, archived_members=[_member(90, "OLD@mail.org", left)],
        loans=[_loan(1, 1), _loan(2, 2, None), _loan(3, 3), _loan(4, 4), _loan(6, 6), _loan(7, 7)],
        overdue_fines=[_fine(1, 1, 1), _fine(3, 3, 3, "1.99"), _fine(4, 4, 5), _fine(6, 6, 6), _fine(8, 99, 8)],
        repayments=[_repayment(1, 1, 1), _repayment(2, 1, 1), _repayment(6, 7, 6), _repayment(9, 9, 77)])
    # 2 has an open loan, 3 owes a cent, 4 and 5 share a fine, 6 and 7 a payment, 8 and 9 refer to rows that are missing.
    out = departures.archive_departed_members(lib)
    assert {tuple(r) for r in out.result.collect()} == {(1, 1, 1, 2), (10, 0, 0, 0)}
    archived = {r["member_id"]: r["date_left"] for r in out.tables["archived_members"].collect()}
    assert archived == {90: left, 1: dt.date(2025, 1, 1), 10: dt.date(2025, 1, 1)}


def test_empty_tables(spark):
    lib = _library(spark)
    assert departures.archive_departed_members(lib).result.count() == 0
    assert database_load.prepare_database_load(lib).result.count() == 0


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_loadable_tables_pass_the_audit(spark, request, scale):
    lib = Library.open(spark, request.getfixturevalue(scale))
    out = database_load.prepare_database_load(lib)
    assert quality.data_quality_audit(lib.replace(**out.tables)).where("violations > 0").count() == 0
    for table in S.STATE_TABLES:
        assert _rows(out.tables[table]) + _rows(out.extra[f"refused/{table}"].drop("reasons")) == _rows(lib[table])


def test_refusals_pass_down_to_repayments(spark):
    copy = dict(item_id=1, item_title="T", author="A", item_type_id=1, year_of_publication=2000, isbn=None,
                date_added=dt.date(2020, 1, 1), date_removed=None, item_status_id=1)
    copies = [tuple((copy | change)[c] for c in S.COPIES.fieldNames())
              for change in ({}, {"item_id": 2, "item_status_id": 9}, {"item_id": 3, "author": "a" * 101})]
    lib = _library(
        spark, copies=copies,
        members=[_member(1, "a@mail.org"), _member(2, "A@MAIL.org"), _member(3, "nobody"), _member(4, username=None)],
        loans=[_loan(1, 1), _loan(2, 2), _loan(3, 1, item_id=2), _loan(4, 99)],
        overdue_fines=[_fine(1, 1, 1), _fine(2, 2, 1), _fine(3, 4, 99)],
        repayments=[_repayment(1, 1, 1), _repayment(2, 1, 2), _repayment(3, 1, 98)])
    out = database_load.prepare_database_load(lib)
    assert {tuple(r) for r in out.result.collect()} == {
        ("members", 2, False), ("members", 3, False), ("members", 4, False), ("copies", 2, False), ("copies", 3, False),
        ("loans", 2, True), ("loans", 3, True), ("loans", 4, False),
        ("overdue_fines", 2, True), ("overdue_fines", 3, False), ("repayments", 2, True), ("repayments", 3, False)}
    reasons = {r["loan_id"]: r["reasons"] for r in out.extra["refused/loans"].collect()}
    assert reasons == {2: ["parent of member_id refused"], 3: ["parent of item_id refused"], 4: ["no parent for member_id"]}
