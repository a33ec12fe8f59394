"""Analytics over request streams: de-duplication, per-day and sliding-window
counts, desk sessions, late arrivals and running open-loan counts.

Each micro-batch leaves its own share of the result: counts by day, parts of
sessions, deliveries per request.  Requests whose seq was seen before are left
out, across batches too.  Shares add up in any order, so late rows (up to any
delay) land in the right window, a restart goes on from the last batch, and the
result after the whole stream is exact without going back to the requests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.operators.ordering import prior_max
from lendlake.operators.requests import union_all
from lendlake.plans import circulation
from lendlake.sources import schema as S
from lendlake.sources.tables import Library
from lendlake.streaming import circulation_streams as cs
from lendlake.streaming.micro_batches import BatchLog, new_requests, run_stream, write_part

DELIVERIES = T.StructType([T.StructField("seq", T.LongType()), T.StructField("deliveries", T.LongType())])


def collect_requests(source: DataFrame, root: str) -> BatchLog:
    """Streams a request table, keeping each request once.

    Written per batch: ``requests`` (rows with a new seq), ``seen`` (their
    seq) and ``deliveries`` (seq and the number of rows carrying it in the
    batch, redeliveries included).
    """
    def handle(batch: DataFrame, batch_id: int, log: BatchLog, folder: str) -> None:
        fresh = new_requests(batch, log)
        write_part(fresh, folder, "requests")
        write_part(fresh.select("seq"), folder, "seen")
        write_part(batch.groupBy("seq").agg(F.count(F.lit(1)).alias("deliveries")), folder, "deliveries")

    return run_stream(source, root, handle)


def distinct_requests_of(log: BatchLog, name: str) -> DataFrame:
    return log.read("requests", S.REQUEST_TABLES[name])


# -- requests by day -----------------------------------------------------------

DAY_COUNTS = T.StructType([T.StructField("day", T.DateType()), T.StructField("counted", T.StringType()),
                           T.StructField("n", T.LongType())])


def _first_met(fresh: DataFrame, log: BatchLog, folder: str, key: str, part: str) -> DataFrame:
    """Writes the (day, key) pairs of a batch that no earlier batch has met."""
    pairs = T.StructType([T.StructField("day", T.DateType()), T.StructField(key, T.LongType())])
    met = fresh.where(F.col("day").isNotNull() & F.col(key).isNotNull()).select("day", key).distinct()
    return write_part(met.join(log.read(part, pairs), ["day", key], "left_anti"), folder, part)


def _count_by_day(df: DataFrame, counted: str) -> DataFrame:
    return (df.where(F.col("day").isNotNull()).groupBy("day").agg(F.count(F.lit(1)).alias("n"))
            .select("day", F.lit(counted).alias("counted"), "n"))


def count_days(source: DataFrame, root: str) -> BatchLog:
    """Counts check-out requests by day as they stream in.

    Written per batch: ``days`` (what the batch adds to each day's requests,
    members and copies), ``members`` and ``copies`` (who and what was first met
    on a day) and ``seen``.  All of it adds up, so a late request only adds to its
    own day, and longer windows are put together from days.
    """
    def handle(batch: DataFrame, batch_id: int, log: BatchLog, folder: str) -> None:
        fresh = (new_requests(batch, log).select("seq", F.to_date("requested_at").alias("day"), "member_id", "item_id")
                 .persist())
        members = _first_met(fresh, log, folder, "member_id", "members")
        copies = _first_met(fresh, log, folder, "item_id", "copies")
        write_part(union_all([_count_by_day(fresh, "requests"), _count_by_day(members, "members"),
                              _count_by_day(copies, "copies")]), folder, "days")
        write_part(fresh.select("seq"), folder, "seen")
        fresh.unpersist()

    return run_stream(source, root, handle)


def daily_checkout_counts(log: BatchLog) -> DataFrame:
    """Requests, distinct members and distinct copies per day, from the counts of :func:`count_days`."""
    return (log.read("days", DAY_COUNTS).groupBy("day")
            .agg(*[F.coalesce(F.sum(F.when(F.col("counted") == c, F.col("n"))), F.lit(0)).alias(c)
                   for c in ("requests", "members", "copies")]))


def weekly_active_borrowers(log: BatchLog, days: int = 7) -> DataFrame:
    """Distinct members and requests in windows of ``days`` days starting at every midnight.

    A day belongs to the windows that start on it or up to ``days - 1`` days before.
    """
    requests = (log.read("days", DAY_COUNTS).where("counted = 'requests'")
                .select("day", F.lit(None).cast("long").alias("member_id"), "n"))
    members = log.read("members", T.StructType([T.StructField("day", T.DateType()),
                                                T.StructField("member_id", T.LongType())]))
    start = F.explode(F.sequence(F.date_sub("day", days - 1), F.col("day")).cast("array<timestamp_ntz>"))
    return (requests.unionByName(members.withColumn("n", F.lit(0).cast("long")))
            .select(start.alias("window_start"), "member_id", "n")
            .groupBy("window_start").agg(F.countDistinct("member_id").alias("members"), F.sum("n").alias("requests"))
            .select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {days} DAYS")).alias("window_end"),
                    "members", "requests"))


# -- desk sessions -------------------------------------------------------------

SESSIONS = T.StructType([
    T.StructField("member_id", T.LongType()), T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()), T.StructField("requests", T.LongType())])


def sessions_in_blocks(requests: DataFrame, gap_minutes: int = 30, block: str = "1 hour") -> DataFrame:
    """Sessions as far as they lie within one time block.

    Grouping by (member, block) spreads a very busy member over many tasks and
    leaves a few sessions per hour of theirs, however many requests they make.
    """
    # session_window also joins a request exactly one gap after the previous
    # one; timestamps are in microseconds, so one microsecond less gives
    # "less than the gap".
    gap = f"{gap_minutes * 60 * 1_000_000 - 1} microseconds"
    return (requests.withColumn("_block", F.window("requested_at", block).start)
            .groupBy("member_id", "_block", F.session_window("requested_at", gap).alias("s"))
            .agg(F.min("requested_at").alias("session_start"), F.max("requested_at").alias("session_end"),
                 F.count(F.lit(1)).alias("requests"))
            .select(*SESSIONS.fieldNames()))


def joined_sessions(parts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Whole sessions from parts found in different blocks or batches.

    A part continues the session before it if it starts less than the gap
    after the latest request so far; parts may overlap.
    """
    order = Window.partitionBy("member_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    continues = F.col("session_start") < reached + F.expr(f"INTERVAL {gap_minutes} MINUTES")
    return (parts.withColumn("_new", F.when(continues, 0).otherwise(1))
            .withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("member_id", "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("requests").alias("requests"))
            .select(*SESSIONS.fieldNames()))


def collect_sessions(source: DataFrame, root: str) -> BatchLog:
    """Finds the sessions of each batch as requests stream in; written per batch: ``sessions`` and ``seen``."""
    def handle(batch: DataFrame, batch_id: int, log: BatchLog, folder: str) -> None:
        fresh = new_requests(batch, log).select("seq", "member_id", "requested_at").persist()
        write_part(joined_sessions(sessions_in_blocks(fresh)), folder, "sessions")
        write_part(fresh.select("seq"), folder, "seen")
        fresh.unpersist()

    return run_stream(source, root, handle)


def desk_sessions(log: BatchLog) -> DataFrame:
    """Per member, requests less than 30 minutes apart form one desk visit, across all batches."""
    return joined_sessions(log.read("sessions", SESSIONS))


# -- redelivered requests ------------------------------------------------------

def deduplicated(log: BatchLog, name: str) -> DataFrame:
    """source, seq, requested_at and deliveries of every distinct request seen."""
    deliveries = log.read("deliveries", DELIVERIES).groupBy("seq").agg(F.sum("deliveries").alias("deliveries"))
    return (distinct_requests_of(log, name).select("seq", "requested_at").join(deliveries, "seq")
            .select(F.lit(name).alias("source"), "seq", "requested_at", F.col("deliveries").cast("long")))


# -- late arrivals -------------------------------------------------------------

LATE_SOURCES = ("checkout_requests", "return_requests", "payment_requests", "copy_requests",
                "member_applications", "member_requests")


def late_arrivals(lib: Library, sources: tuple[str, ...] = LATE_SOURCES) -> DataFrame:
    """Requests made more than a day before the latest request time already seen.

    The running maximum over arrival order is computed per contiguous range
    of seq in parallel, carrying each range's maximum into the next.
    """
    frames = []
    for name in sources:
        reqs = lib[name].select("seq", "requested_at").dropDuplicates(["seq"])
        marked = prior_max(reqs, "seq", "requested_at", "high_water")
        late = marked.where(F.col("requested_at") < F.col("high_water") - F.expr("INTERVAL 1 DAY"))
        frames.append(late.select(F.lit(name).alias("source"), "seq", "requested_at", "high_water",
                                  F.timestamp_diff("SECOND", "requested_at", "high_water").alias("lag_seconds")))
    return reduce(DataFrame.unionByName, frames)


# -- running open-loan counts --------------------------------------------------

def open_loans_running(lib: Library, checkouts: BatchLog, returns: BatchLog) -> DataFrame:
    """Each member's open loans after the streamed check-outs and returns.

    The open loans of the starting tables plus the changes that each batch of
    either stream wrote: check-outs granted without a return date add one,
    the first accepted return of an open loan takes one away.
    """
    start = lib.loans.where(F.col("date_returned").isNull()).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("change"))
    changes = union_all([start, *[log.read("open_loans", cs.OPEN_LOAN_CHANGES) for log in (checkouts, returns)]])
    counts = changes.groupBy("member_id").agg(F.sum("change").alias("_open"))
    return (lib.members.select("member_id").join(counts, "member_id", "left")
            .select("member_id", F.coalesce("_open", F.lit(0)).alias("open_loans")))


def open_loans_batch(lib: Library) -> DataFrame:
    """The same counts computed from the whole request tables at once."""
    granted = circulation.process_checkouts(lib).added["loans"]
    returns = circulation.process_returns(lib).added["returns"].select("loan_id").distinct()
    start = lib.loans.where(F.col("date_returned").isNull())
    closed = start.join(returns, "loan_id", "left_semi").groupBy("member_id").agg(F.count(F.lit(1)).alias("_c"))
    opened = granted.where(F.col("date_returned").isNull()).groupBy("member_id").agg(F.count(F.lit(1)).alias("_o"))
    base = start.groupBy("member_id").agg(F.count(F.lit(1)).alias("_s"))
    n = F.coalesce("_s", F.lit(0)) - F.coalesce("_c", F.lit(0)) + F.coalesce("_o", F.lit(0))
    return (lib.members.select("member_id").join(base, "member_id", "left").join(closed, "member_id", "left")
            .join(opened, "member_id", "left").select("member_id", n.cast("long").alias("open_loans")))


# Plain-SQL statements of the results after the whole stream.

DAILY_CHECKOUT_COUNTS_SQL = """
SELECT CAST(requested_at AS DATE) AS day, count(DISTINCT seq)::BIGINT AS requests,
       count(DISTINCT member_id)::BIGINT AS members, count(DISTINCT item_id)::BIGINT AS copies
FROM checkout_requests GROUP BY 1
"""

WEEKLY_ACTIVE_BORROWERS_SQL = """
WITH r AS (SELECT DISTINCT seq, member_id, CAST(requested_at AS DATE) AS d FROM checkout_requests),
w AS (SELECT CAST(d - CAST(k AS INTEGER) AS TIMESTAMP) AS window_start, seq, member_id
      FROM r, range(0, 7) t(k))
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end,
       count(DISTINCT member_id)::BIGINT AS members, count(DISTINCT seq)::BIGINT AS requests
FROM w GROUP BY window_start
"""

DESK_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT seq, member_id, requested_at FROM checkout_requests),
g AS (SELECT *, CASE WHEN lag(requested_at) OVER (PARTITION BY member_id ORDER BY requested_at, seq) IS NULL
                      OR requested_at >= lag(requested_at) OVER (PARTITION BY member_id ORDER BY requested_at, seq)
                                         + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
      FROM r),
s AS (SELECT *, sum(starts) OVER (PARTITION BY member_id ORDER BY requested_at, seq) AS session FROM g)
SELECT member_id, min(requested_at) AS session_start, max(requested_at) AS session_end,
       count(*)::BIGINT AS requests
FROM s GROUP BY member_id, session
"""

DEDUPE_REQUEST_STREAMS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS source, seq, min(requested_at) AS requested_at, count(*)::BIGINT AS deliveries "
    f"FROM {n} GROUP BY seq" for n in ("checkout_requests", "return_requests", "payment_requests"))

LATE_ARRIVALS_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (
  SELECT '{n}' AS source, seq, requested_at,
         max(requested_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water,
         (epoch_us(max(requested_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
          - epoch_us(requested_at)) // 1000000 AS lag_seconds
  FROM (SELECT DISTINCT seq, requested_at FROM {n}))
WHERE requested_at < high_water - INTERVAL 1 DAY""" for n in LATE_SOURCES)
