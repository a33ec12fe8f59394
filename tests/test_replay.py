"""The replayed backlog against a plain Python replay of one request at a time."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendlake.plans.replay import replay_circulation
from lendlake.sources import schema as S
from lendlake.sources.tables import Library

BLANK = dt.date(1900, 1, 1)


def replayed(lib):
    """(result rows, copy statuses, loans, fines) after applying the requests in order."""
    members = {r["member_id"] for r in lib.members.collect()}
    status = {r["item_id"]: r["item_status_id"] for r in lib.copies.collect()}
    loans = {r["loan_id"]: r.asDict() for r in lib.loans.collect()}
    known = set(loans)
    fines = [r.asDict() for r in lib.overdue_fines.collect()]
    next_fine = max((f["overdue_fine_id"] for f in fines), default=0) + 1
    next_loan, result, touched = max(loans) + 1, {}, set()
    events = {(r["requested_at"], kind, r["seq"]): r.asDict() for kind, name in enumerate(("return_requests", "checkout_requests"))
              for r in lib[name].collect()}
    for (_, kind, seq), r in sorted(events.items(), key=lambda e: e[0]):
        if kind == 0:
            loan = loans.get(r["loan_id"]) if r["loan_id"] in known else None
            late = (r["date_returned"] - loan["due_date"]).days if loan else None
            ok = loan is not None and late < 10000
            result["return_requests", seq] = (ok, r["loan_id"] if ok else None)
            if ok:
                loan["date_returned"] = r["date_returned"]
                if late > 0:
                    fine = Decimal(late) / 10
                    fines.append({"overdue_fine_id": next_fine, "loan_id": loan["loan_id"], "member_id": loan["member_id"],
                                  "overdue_fine": fine, "amount_repaid": Decimal(0), "outstanding_balance": fine})
                    next_fine += 1
                if r["date_returned"] != BLANK:
                    touched.add(loan["loan_id"])
                    if loan["item_id"] in status:
                        status[loan["item_id"]] = S.AVAILABLE
        else:
            ok = r["member_id"] in members and r["due_date"] is not None and status.get(r["item_id"]) == S.AVAILABLE
            result["checkout_requests", seq] = (ok, next_loan if ok else None)
            if ok:
                status[r["item_id"]] = S.ON_LOAN
                loans[next_loan] = {"loan_id": next_loan, "item_id": r["item_id"], "date_returned": r["date_returned"]}
                next_loan += 1
    for f in fines:
        if f["loan_id"] in touched:
            f["outstanding_balance"] = f["overdue_fine"] - f["amount_repaid"]
    return result, status, loans, fines


def check(lib):
    outcome = replay_circulation(lib)
    result, status, loans, fines = replayed(lib)
    rows = outcome.result.collect()
    assert {(r["source"], r["seq"]): (r["accepted"], r["loan_id"]) for r in rows} == result
    assert len(rows) == len(result) and all((r["reason"] is None) == r["accepted"] for r in rows)
    assert {r["item_id"]: r["item_status_id"] for r in outcome.tables["copies"].collect()} == status
    got = outcome.tables["loans"].collect()
    assert {r["loan_id"]: (r["item_id"], r["date_returned"]) for r in got} == {
        k: (v["item_id"], v["date_returned"]) for k, v in loans.items()}
    assert sorted(tuple(r) for r in outcome.tables["overdue_fines"].collect()) == sorted(
        tuple(f[c] for c in S.OVERDUE_FINES.fieldNames()) for f in fines)
    assert outcome.rejected.count() == sum(not ok for ok, _ in result.values())


def test_sample_backlog(spark, small):
    check(Library.open(spark, small))


@pytest.mark.parametrize("seed", [1, 2])
def test_few_copies_go_round(spark, small, seed):
    """Made-up requests for thirty copies, so that each is lent and returned many times."""
    lib = Library.open(spark, small)
    loans = lib.loans.dropDuplicates(["item_id"]).orderBy("item_id").limit(30)
    items = [r["item_id"] for r in loans.collect()]
    at = F.timestamp_add("MINUTE", F.pmod(F.hash("seq", F.lit(seed)), F.lit(6000)), F.lit("2025-01-02 00:00:00").cast("timestamp_ntz"))
    ask = lib.checkout_requests.withColumns({
        "item_id": F.element_at(F.lit(items), F.pmod(F.hash("seq"), F.lit(30)) + 1), "requested_at": at})
    back = lib.return_requests.dropDuplicates(["seq"]).drop("loan_id").withColumn("n", F.pmod(F.hash("seq"), F.lit(30)))
    ids = spark.createDataFrame([(i, r["loan_id"]) for i, r in enumerate(loans.collect())], "n int, loan_id long")
    back = back.join(ids, "n").withColumn("requested_at", at).select(*S.RETURN_REQUESTS.fieldNames())
    check(lib.replace(checkout_requests=ask, return_requests=back))


def test_nothing_to_replay(spark, small):
    lib = Library.open(spark, small)
    outcome = replay_circulation(lib.replace(checkout_requests=lib.checkout_requests.limit(0),
                                             return_requests=lib.return_requests.limit(0)))
    assert outcome.result.collect() == [] and outcome.tables["loans"].count() == lib.loans.count()
