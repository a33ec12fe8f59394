"""Check-outs, returns and repayments processed continuously as requests arrive.

Each job applies the same screening as its batch operator to every
micro-batch, against the starting tables plus what earlier batches
committed.  Because requests arrive in seq order, the final result after the
whole stream equals the batch operator run once on the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.plans import circulation
from lendlake.plans.catalogue import max_id
from lendlake.sources import schema as S
from lendlake.sources.tables import Library
from lendlake.streaming.micro_batches import BatchLog, max_of, new_requests, run_stream, write_part

CHECKOUT_RESULT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("loan_id", T.LongType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType())])
RETURN_RESULT = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("loan_id", T.LongType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("overdue_fine_id", T.LongType()),
    T.StructField("overdue_fine", S.MONEY), T.StructField("reason", T.StringType())])
RETURNED = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("loan_id", T.LongType()),
    T.StructField("date_returned", T.DateType()), T.StructField("item_id", T.LongType())])
OPEN_LOAN_CHANGES = T.StructType([T.StructField("member_id", T.LongType()), T.StructField("change", T.LongType())])
LEDGER_ROWS = T.StructType(S.REPAYMENTS.fields + [T.StructField("seq", T.LongType())])


def _seen(df: DataFrame) -> DataFrame:
    return df.select("seq")


# -- check-outs --------------------------------------------------------------

def stream_checkouts(lib: Library, source: DataFrame, root: str) -> BatchLog:
    """Grants copies to check-out requests as they stream in.

    Per batch: requests not seen before are screened against the members,
    the copies with every copy granted so far set On Loan, and numbered after
    the largest loan id so far.  Written per batch: ``screened`` (the requests
    as judged), ``results``, ``loans`` (new loans), ``copies`` (the copies lent,
    with their new status), ``open_loans`` (what the batch adds to each member's
    open loans), ``rejected`` and ``seen``.
    """
    base_loan = max_id(lib.loans, "loan_id")

    def handle(batch: DataFrame, batch_id: int, log: BatchLog, folder: str) -> None:
        reqs = new_requests(batch, log)
        granted = log.read("loans", S.LOANS)
        lent = granted.select("item_id").distinct().withColumn("_lent", F.lit(True))
        copies = (lib.copies.join(lent, "item_id", "left")
                  .withColumn("item_status_id", F.when(F.col("_lent"), F.lit(S.ON_LOAN))
                              .otherwise(F.col("item_status_id"))).drop("_lent"))
        screened = write_part(circulation.screen_checkouts(reqs, lib.members, copies), folder, "screened")
        out = circulation.grant_checkouts(screened, lib.loans, copies, max_of(granted, "loan_id", base_loan) + 1,
                                          ranges_from=screened)
        write_part(out.result, folder, "results")
        loans = write_part(out.added["loans"], folder, "loans")
        write_part(lib.copies.join(loans, "item_id", "left_semi").withColumn("item_status_id", F.lit(S.ON_LOAN)),
                   folder, "copies")
        write_part(loans.where(F.col("date_returned").isNull()).groupBy("member_id")
                   .agg(F.count(F.lit(1)).alias("change")), folder, "open_loans")
        write_part(out.rejected, folder, "rejected")
        write_part(_seen(screened), folder, "seen")

    return run_stream(source, root, handle)


def checkout_results(log: BatchLog) -> DataFrame:
    """seq, loan_id, accepted, reason of every request processed so far."""
    return log.read("results", CHECKOUT_RESULT)


# -- returns -----------------------------------------------------------------

def stream_returns(lib: Library, source: DataFrame, root: str) -> BatchLog:
    """Records returns as they stream in, raising fines numbered in seq order.

    Written per batch: ``screened`` (the requests as judged), ``results``,
    ``fines`` (new fines), ``returns`` (the accepted returns), ``rejected`` and
    ``seen``; and, as they stand after the batch, the rows it changed: ``loans``,
    ``copies`` and ``balances`` (older fines of the loans returned).
    ``open_loans`` holds what the batch takes from each member's open loans.
    """
    base_fine = max_id(lib.overdue_fines, "overdue_fine_id")

    def handle(batch: DataFrame, batch_id: int, log: BatchLog, folder: str) -> None:
        reqs = new_requests(batch, log)
        raised = log.read("fines", S.OVERDUE_FINES)
        earlier = log.read("returns", RETURNED)
        screened = write_part(circulation.screen_returns(reqs, lib.loans), folder, "screened")
        out = circulation.settle_returns(screened, lib.loans, lib.copies, lib.overdue_fines,
                                         max_of(raised, "overdue_fine_id", base_fine) + 1, ranges_from=screened)
        write_part(out.result, folder, "results")
        write_part(out.added["overdue_fines"], folder, "fines")
        returns = write_part(out.added["returns"], folder, "returns")
        returned = lib.loans.join(returns, "loan_id", "left_semi")
        write_part(circulation.loans_after_returns(returned, earlier.unionByName(returns)), folder, "loans")
        freed = circulation.real_returns(returns)
        write_part(circulation.copies_after_returns(lib.copies.join(freed, "item_id", "left_semi"), freed),
                   folder, "copies")
        older = lib.overdue_fines.unionByName(raised).join(freed, "loan_id", "left_semi")
        write_part(circulation.refresh_balances(older, freed), folder, "balances")
        write_part(returned.where(F.col("date_returned").isNull()).join(earlier, "loan_id", "left_anti")
                   .groupBy("member_id").agg((-F.count(F.lit(1))).alias("change")), folder, "open_loans")
        write_part(out.rejected, folder, "rejected")
        write_part(_seen(screened), folder, "seen")

    return run_stream(source, root, handle)


def return_results(log: BatchLog) -> DataFrame:
    return log.read("results", RETURN_RESULT)


def returns_state(lib: Library, log: BatchLog) -> dict[str, DataFrame]:
    """The loans, copies and fines after every committed batch of returns."""
    returns = log.read("returns", RETURNED)
    fines = lib.overdue_fines.unionByName(log.read("fines", S.OVERDUE_FINES))
    return {"loans": circulation.loans_after_returns(lib.loans, returns),
            "copies": circulation.copies_after_returns(lib.copies, returns),
            "overdue_fines": circulation.refresh_balances(fines, returns)}


# -- repayments --------------------------------------------------------------

def stream_repayments(lib: Library, source: DataFrame, root: str) -> BatchLog:
    """Posts fine repayments to the ledger as they stream in.

    Written per batch: ``screened`` (the requests as judged), ``ledger`` (new
    ledger rows with their seq), ``rejected`` and ``seen``.
    """
    base_id = max_id(lib.repayments, "repayment_id")

    def handle(batch: DataFrame, batch_id: int, log: BatchLog, folder: str) -> None:
        reqs = new_requests(batch, log)
        posted = log.read("ledger", LEDGER_ROWS)
        screened = write_part(circulation.screen_payments(reqs, lib.members, lib.overdue_fines), folder, "screened")
        out = circulation.post_payments(screened, lib.overdue_fines, lib.repayments,
                                        max_of(posted, "repayment_id", base_id) + 1, ranges_from=screened)
        write_part(out.added["repayments"], folder, "ledger")
        write_part(out.rejected, folder, "rejected")
        write_part(_seen(screened), folder, "seen")

    return run_stream(source, root, handle)


def repayment_fines(lib: Library, log: BatchLog) -> DataFrame:
    """Every fine after all committed payments: the highest-seq payment sets
    the repaid amount and the balance."""
    posted = log.read("ledger", LEDGER_ROWS)
    paid = posted.groupBy("overdue_fine_id").agg(F.max_by("amount_repaid", "seq").alias("_paid"))
    return (lib.overdue_fines.join(paid, "overdue_fine_id", "left")
            .withColumns({
                "amount_repaid": F.coalesce("_paid", "amount_repaid").cast(S.MONEY),
                "outstanding_balance": F.when(F.col("_paid").isNotNull(),
                                              (F.col("overdue_fine") - F.col("_paid")).cast(S.MONEY))
                .otherwise(F.col("outstanding_balance"))})
            .select(*S.OVERDUE_FINES.fieldNames()))


def repayment_ledger(lib: Library, log: BatchLog) -> DataFrame:
    return lib.repayments.unionByName(log.read("ledger", LEDGER_ROWS).drop("seq"))
