"""Replay of a backlog of check-outs and returns in the order they were made.

Unlike the batch operators, which grant a copy once per batch, a copy returned
within the backlog can be lent again. The returns that free a copy cut its
check-outs into spans; in each span the first valid check-out gets the copy. The
number of a request's span is the number of such returns before it, counted per copy and day
and carried over from day to day, so a copy in great demand is not sorted in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions import columns as C
from lendlake.operators.ordering import assign_ids
from lendlake.operators.requests import Outcome, distinct_requests, earliest_where, first_failure, has_match
from lendlake.plans.catalogue import max_id
from lendlake.plans.circulation import FINE_COLS, LOAN_COLS, screen_returns, settle_returns
from lendlake.sources import schema as S
from lendlake.sources.tables import Library, stored

DAY = 86_400_000_000


def with_spans(checkouts: DataFrame, freeing: DataFrame) -> DataFrame:
    """``checkouts`` with ``span``: how many rows of ``freeing`` their copy has up to then.

    Both have item_id, ``at`` (microseconds) and seq; at one moment returns come first.
    """
    events = (checkouts.withColumn("_returns", F.lit(0))
              .unionByName(freeing.select("item_id", "at", "seq", F.lit(1).alias("_returns")), allowMissingColumns=True)
              .withColumn("_day", F.floor(F.col("at") / DAY)))
    days = events.groupBy("item_id", "_day").agg(F.sum("_returns").alias("_n"))
    earlier = Window.partitionBy("item_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("item_id", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = (Window.partitionBy("item_id", "_day").orderBy("at", F.desc("_returns"), "seq")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (events.withColumn("_within", F.sum("_returns").over(within)).where("_returns = 0")
            .join(days, ["item_id", "_day"])
            .withColumn("span", F.col("_before") + F.col("_within"))
            .drop("_returns", "_day", "_n", "_before", "_within"))


def screen_replayed_checkouts(lib: Library, freeing: DataFrame) -> DataFrame:
    """Distinct check-outs with ``span`` and ``reason`` (null when granted)."""
    requests = distinct_requests(lib.checkout_requests).withColumn("at", C.micros("requested_at"))
    requests = has_match(requests, lib.members, "member_id", flag="_member")
    status = lib.copies.select("item_id", F.col("item_status_id").alias("_status")).dropDuplicates(["item_id"])
    requests = with_spans(requests.join(status, "item_id", "left"), freeing)
    fault = first_failure([(~F.col("_member"), "unknown member"), (F.col("due_date").isNull(), "missing due_date"),
                           (F.col("_status").isNull(), "unknown copy"),
                           ((F.col("span") == 0) & (F.col("_status") != S.AVAILABLE), "copy not available")])
    requests = requests.withColumns({"_fault": fault, "_order": F.struct("at", "seq")})
    requests = earliest_where(requests, ["item_id", "span"], F.col("_fault").isNull(), "_first", order="_order")
    taken = F.when(~F.col("_first"), F.lit("copy lent to an earlier request"))
    return requests.withColumn("reason", F.coalesce("_fault", taken)).drop("_member", "_status", "_fault", "_order", "_first")


def replay_circulation(lib: Library) -> Outcome:
    """Applies check-outs and returns one at a time by ``requested_at``.

    At one moment returns come before check-outs, then the lower seq comes first. A return
    names a loan of the tables as read. It frees the loan's copy whatever the copy's status is, even if
    it has been lent again, unless it is dated on the blank day. ``result`` has a row per
    request: source, seq, accepted, loan_id (the new loan or the one returned), reason.
    """
    screened = screen_returns(lib.return_requests, lib.loans).withColumn("at", C.micros("requested_at"))
    # Returns take effect by their place in the order of requests, not by seq.
    returns = stored(assign_ids(screened, "at", 1, "place", then_by=["seq"],
                                ranges_from=lib.return_requests.select(C.micros("requested_at").alias("at"))), "replay-returns")
    settled = settle_returns(returns.withColumn("seq", F.col("place")), lib.loans, lib.copies, lib.overdue_fines,
                             max_id(lib.overdue_fines, "overdue_fine_id") + 1)
    freeing = (returns.where(F.col("reason").isNull() & (F.col("date_returned") != F.lit(S.BLANK_DATE).cast("date")))
               .select(F.col("_item_id").alias("item_id"), "at", "seq"))

    checkouts = stored(screen_replayed_checkouts(lib, freeing), "replay-checkouts")
    checkouts = assign_ids(checkouts, "at", max_id(lib.loans, "loan_id") + 1, "loan_id", where=F.col("reason").isNull(),
                           then_by=["seq"])
    granted = checkouts.where(F.col("loan_id").isNotNull())
    new_loans = granted.withColumn("overdue_fee", F.lit(Decimal("0.00")).cast(S.FEE)).select(*LOAN_COLS)

    last = (granted.select("item_id", "span", F.lit(0).alias("freed"))
            .unionByName(freeing.select("item_id", F.lit(-1).cast("long").alias("span"), F.lit(1).alias("freed")))
            .groupBy("item_id").agg(F.max("span").alias("_lent"), F.sum("freed").alias("_freed")))
    status = (F.when(F.col("_lent") == F.col("_freed"), S.ON_LOAN).when(F.col("_freed") > 0, S.AVAILABLE)
              .otherwise(F.col("item_status_id")))
    copies = lib.copies.join(last, "item_id", "left").withColumn("item_status_id", status).select(*S.COPIES.fieldNames())

    rows = [df.withColumn("source", F.lit(name)) for name, df in
            (("checkout_requests", checkouts), ("return_requests", returns))]
    accepted = F.col("reason").isNull()
    result = [df.select("source", "seq", accepted.alias("accepted"), F.when(accepted, F.col("loan_id")).alias("loan_id"), "reason")
              for df in rows]
    rejected = [df.where(~accepted).select("source", *S.REQUEST_TABLES[name].fieldNames(), "reason")
                for name, df in zip(("checkout_requests", "return_requests"), rows)]
    return Outcome(result[0].unionByName(result[1]),
                   {"loans": settled.tables["loans"].unionByName(new_loans), "copies": copies,
                    "overdue_fines": settled.tables["overdue_fines"].select(*FINE_COLS)},
                   rejected[0].drop("loan_id").unionByName(rejected[1], allowMissingColumns=True), {"loans": new_loans})
