"""Groups of documents whose word shingles overlap, found exactly.

Two documents link when the Jaccard similarity of their shingle sets reaches the
threshold. This is a search for common occurrences in inverted lists: a pair needs
at least T shingles in common. The lists that are merged are those of each set's
rarest shingles (its prefix); Spark merges them by counting, per pair, the lists
both are on. Pairs whose count can still reach T are completed by looking the
rest, the long lists, up in the sorted sets themselves by binary search.

Large groups of near copies are never paired member by member. Each set is first
held against one hub, the set it shares most lists with; what that links is one
component, and later searches only look for links between different components. Sets
that stay just short of their hub meet by what sets them apart from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.words import Words, mix, slices, window_hashes
from lendlake.operators.components import connected_components
from lendlake.sources.tables import stored, table_path

PREFIX = 0.25
FREQUENT = 65_536
HUB_ROUNDS = 2
HUBS = 4
_BLOCK = 4_000_000


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each row's distinct shingles, sorted by row and hash.

    A shingle is ``size`` consecutive words with A-Z in lower case; a text with
    fewer words has one shingle, the whole sequence.
    """
    w = Words(column, lower=True)
    n = np.diff(w.offsets)
    count = np.where(n >= size, n - size + 1, 0)
    row = np.repeat(np.arange(len(n)), count)
    start = w.offsets[:-1][row] + np.arange(len(row)) - np.searchsorted(row, row)
    hashes = window_hashes(w.hashes, size)[start] if len(row) else np.zeros(0, np.uint64)
    for r in np.flatnonzero((n > 0) & (n < size)):
        row = np.append(row, r)
        hashes = np.append(hashes, window_hashes(w.hashes[w.offsets[r]:w.offsets[r + 1]], int(n[r])))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


def _set_ids(row: np.ndarray, hashes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's number of shingles and an id that depends on its set alone."""
    count = np.bincount(row, minlength=rows)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    ends = np.cumsum(count)
    return count, mix(total[ends] - total[ends - count] + count.astype(np.uint64)).view(np.int64)


def _summary(size: int):
    """A row per document, and rows of shingles that are frequent within the task."""

    def frequent(held: list[np.ndarray]) -> pa.RecordBatch:
        token, n = np.unique(np.concatenate(held), return_counts=True)
        token, n = token[n > 2], n[n > 2]
        return pa.RecordBatch.from_arrays([pa.nulls(len(token), pa.int64()), pa.array(token.view(np.int64)),
                                           pa.array(n), pa.array(np.ones(len(n), dtype=bool))],
                                          ["doc_id", "key", "n", "frequent"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in slices(batches):
            row, hashes = shingle_sets(batch["text"], size)
            count, ids = _set_ids(row, hashes, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids), pa.array(count),
                                              pa.array(np.zeros(batch.num_rows, dtype=bool))],
                                             ["doc_id", "key", "n", "frequent"])
            held.append(hashes)
            if sum(map(len, held)) > _BLOCK:
                yield frequent(held)
                held = []
        if held:
            yield frequent(held)

    return run


def _postings(size: int, frequent: np.ndarray):
    """(token, set_id, n) for the prefix of each set, once per set and task.

    Sets are ordered by hash with the frequent shingles last.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            row, hashes = shingle_sets(batch["text"], size)
            count, ids = _set_ids(row, hashes, batch.num_rows)
            at = np.searchsorted(frequent, hashes)
            late = frequent[np.minimum(at, len(frequent) - 1)] == hashes if len(frequent) else np.zeros(len(row), bool)
            order = np.lexsort((late, row))
            row, hashes = row[order], hashes[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            new = np.zeros(batch.num_rows, dtype=bool)
            for r, key in enumerate(ids.tolist()):
                if key not in seen:
                    seen.add(key)
                    new[r] = True
            take = new[row] & (rank < prefix_length(count)[row])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[take].view(np.int64)), pa.array(ids[row[take]]), pa.array(count[row[take]])],
                ["token", "set_id", "n"])

    return run


def prefix_length(n):
    """How many shingles of a set of ``n`` are merged."""
    return np.floor(n * PREFIX).astype(np.int64) + 1


def _sorted_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, hashes = shingle_sets(batch["text"], size)
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            asked = pa.array(_set_ids(row, hashes, batch.num_rows)[1] == batch["set_id"].to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch["set_id"], pa.array([hashes[a:z].tobytes() for a, z in zip(ends, ends[1:])], pa.binary())],
                ["set_id", "shingles"]).filter(asked)

    return run


def _linked(percent: int):
    """Keep the pairs whose sets reach the threshold, by binary search in the larger."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["a_shingles"], batch["b_shingles"]):
                few, many = sorted((np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)), key=len)
                at = np.minimum(np.searchsorted(many, few), len(many) - 1)
                both = int((many[at] == few).sum())
                keep.append(100 * both >= percent * (len(few) + len(many) - both))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return run


def _reaches(percent: int):
    """Whether two sets with ``common`` merged lists can still share enough."""
    rest = F.greatest(*(F.col(n) - F.floor(F.col(n) * PREFIX) - 1 for n in ("n", "m")))
    needed = F.ceil((F.col("n") + F.col("m")) * percent / (100 + percent) - 1e-6)
    return F.col("common") + rest >= needed


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(src, dst) of the pairs that link; ``sets`` holds the sorted shingles."""
    a = sets.select(F.col("set_id").alias("src"), F.col("shingles").alias("a_shingles"))
    b = sets.select(F.col("set_id").alias("dst"), F.col("shingles").alias("b_shingles"))
    both = pairs.select("src", "dst").join(a, "src").join(b, "dst").select("src", "dst", "a_shingles", "b_shingles")
    return both.mapInArrow(_linked(percent), "src long, dst long")


def _hub_pairs(postings: DataFrame, seeds: range, percent: int) -> DataFrame:
    """For each set the hub it shares most lists with, if that can be enough.

    A list's hubs are its most central sets, with some chance that grows from seed
    to seed. Lists on which all sets belong to one component have nothing to find
    and are left out.
    """
    def first(seed: int):
        chance = F.pmod(F.xxhash64(F.lit(seed), "set_id"), F.lit(1000)) * (0.0001 * seed)
        return F.max(F.struct((F.col("central") * (1 - chance)).alias("h"), F.col("set_id").alias("hub"),
                              F.col("n").alias("m"), F.col("label").alias("other")))

    lists = postings.groupBy("token").agg(F.min("label").alias("a"), F.max("label").alias("b"),
                                          F.array(*map(first, seeds)).alias("hubs")).where("a <> b")
    bare = F.array_distinct(F.transform("hubs", lambda h: F.struct(h["hub"].alias("hub"), h["m"].alias("m"),
                                                                   h["other"].alias("other"))))
    hubs = lists.select("token", F.explode(bare).alias("h")).select("token", "h.*")
    common = (postings.join(hubs, "token").where("label <> other")
              .groupBy("set_id", "n", "hub", "m").agg(F.count(F.lit(1)).alias("common")))
    best = F.max(F.struct("common", "hub"))
    return (common.where(_reaches(percent)).groupBy("set_id").agg(best.alias("b"))
            .select(F.col("set_id").alias("src"), F.col("b.hub").alias("dst")))


def _differences(percent: int):
    """How each set differs from its hub, if they share half of their shingles or more.

    ``differences`` has the shingles that only the set has, then those that only the hub has, marked
    by inverted bits. ``probes`` and ``reach`` are how many of them to look up and to be found by, see
    :func:`_pairs_within_groups`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, linked, counts, differences = [], [], [], []
            for a, b in zip(batch["a_shingles"], batch["b_shingles"]):
                own, hub = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                extra, missing = (np.setdiff1d(x, y, assume_unique=True) for x, y in ((own, hub), (hub, own)))
                both, every = len(own) - len(extra), len(own) + len(missing)
                near.append(2 * both >= every)
                if near[-1]:
                    apart = len(extra) + len(missing)
                    linked.append(100 * both >= percent * every)
                    probes = apart - (percent * len(extra) + 100 * len(missing)) // (100 + percent)
                    beyond = apart * (100 + percent) - (len(own) + len(hub)) * (100 - percent)
                    counts.append((len(own), probes, apart - max(-(-beyond // (2 * (100 + percent))), 1) + 1))
                    differences.append(np.concatenate([extra, ~missing]).view(np.int64))
            sizes = np.array(counts, dtype=np.int32).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["set_id", "label", "hub"]).filter(pa.array(near, pa.bool_())).columns, pa.array(linked, pa.bool_()),
                 *map(pa.array, sizes.T.copy()), pa.array(differences, pa.list_(pa.int64()))],
                ["set_id", "label", "hub", "linked", "n", "probes", "reach", "differences"])

    return run


def _pairs_within_groups(held: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets with one hub that may link although not both link with the hub.

    Take sets x and y that differ from hub h by the shingles they lack and those they add. If x and y
    link and x does not link with h, then x and y share more than g(y) differences, where g weighs
    what y lacks by 100 / (100 + percent) and what it adds by percent / (100 + percent). So one of any |differences| -
    floor(g(y)) differences of y is also one of x, and x is found by its first ``reach`` for the same reason.
    The differences that fewest sets of the group have come first: where the hub is a copy too, all others
    differ from it by its own changes, which tell nothing. The places of a shared difference in x and y bound
    how many more they can share, and their sizes tell how many they must.
    """
    sides = ["set_id", "label", "hub", "linked", "n", "probes", "reach"]
    each = held.select(*sides, F.explode("differences").alias("token"))
    holders = each.groupBy("hub", "token").agg(F.count(F.lit(1)).alias("holders"))
    ranked = (each.join(holders, ["hub", "token"]).groupBy(*sides)
              .agg(F.array_sort(F.collect_list(F.struct("holders", "token"))).alias("d"))
              .select(*sides, F.size("d").alias("apart"), F.posexplode("d").alias("at", "d")).where("d.holders > 1")
              .withColumns({"token": F.col("d.token"), "rest": F.col("apart") - F.col("at"),
                            "beyond": F.col("apart") * (100 + percent) - F.col("n") * (100 - percent)}))
    x = ranked.where("not linked and at < reach").select("hub", "token", F.col("set_id").alias("src"), "label", "rest", "beyond")
    y = ranked.where("at < probes").select("hub", "token", F.col("set_id").alias("dst"), F.col("label").alias("other"),
                                           F.col("rest").alias("other_rest"), F.col("beyond").alias("other_beyond"))
    enough = F.least("rest", "other_rest") * (2 * (100 + percent)) >= F.col("beyond") + F.col("other_beyond")
    return (x.join(y, ["hub", "token"]).where((F.col("label") != F.col("other")) & enough)
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted sets as lists of numbers, for Spark to look into."""
    for batch in batches:
        tokens = [np.frombuffer(x.as_buffer(), np.int64) for x in batch["shingles"]]
        yield pa.RecordBatch.from_arrays([batch["set_id"], pa.array(tokens, pa.list_(pa.int64()))], ["set_id", "tokens"])


def _pairs_between_groups(sets: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets with different hubs that may link; ``sets`` has (set_id, n, label, hub).

    The whole sets are ordered anew, with the shingles first that fewest of ``sets`` have. Two sets that link
    share at least ``percent`` % of the larger one, so the first shingle they share comes within the rest of
    both, and its places bound how many more they can share. Copies that have many changes of their own begin
    with these, which no other set has, and so a large group of them is not paired member by member.
    """
    each = (shingles.join(sets.select("set_id"), "set_id", "left_semi").select("set_id", "shingles")
            .mapInArrow(_listed, "set_id long, tokens array<long>").select("set_id", F.explode("tokens").alias("token")))
    holders = each.groupBy("token").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = (each.join(holders, "token").groupBy("set_id")
              .agg(F.array_sort(F.collect_list(F.struct("holders", "token"))).alias("d")))
    own = F.col("n") - F.size("d")
    first = F.greatest(F.floor(F.col("n") * (100 - percent) / 100) + 1 - own, F.lit(0)).cast("int")
    x = stored(shared.join(sets, "set_id")
               .select("set_id", "n", "label", "hub", F.size("d").alias("shared"), F.posexplode(F.slice("d", 1, first)).alias("at", "d"))
               .select("d.token", F.col("set_id").alias("src"), "n", "label", "hub", (F.col("shared") - F.col("at")).alias("rest")),
               "rare-shingles")
    y = x.select("token", F.col("src").alias("dst"), F.col("n").alias("m"), F.col("label").alias("other"),
                 F.col("hub").alias("other_hub"), F.col("rest").alias("other_rest"))
    enough = F.least("rest", "other_rest") * (100 + percent) >= (F.col("n") + F.col("m")) * percent
    apart = (F.col("label") != F.col("other")) & (F.col("hub") != F.col("other_hub"))
    return x.join(y, "token").where((F.col("src") < F.col("dst")) & apart & enough).select("src", "dst").distinct()


def _remaining_pairs(postings: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets of different components that can still link.

    Sets are grouped by the most central set on their lists. Within a group they meet by what sets them
    apart from it, so a large group of texts near the threshold is not paired member by member. Sets of
    different groups meet on the rarest shingles of the whole sets.
    """
    mixed = (postings.groupBy("token").agg(F.min("label").alias("a"), F.max("label").alias("b"), F.max(F.struct("central", "set_id")).alias("top"))
             .where("a <> b").select("token", "top"))
    hubs = stored(postings.join(mixed, "token").groupBy("set_id", "n", "label").agg(F.max("top").alias("top"))
                  .select("set_id", "n", "label", F.col("top.set_id").alias("hub")), "hubs")
    held = stored(hubs.drop("n").join(shingles.withColumnRenamed("shingles", "a_shingles"), "set_id")
                  .join(shingles.select(F.col("set_id").alias("hub"), F.col("shingles").alias("b_shingles")), "hub")
                  .select("set_id", "label", "hub", "a_shingles", "b_shingles")
                  .mapInArrow(_differences(percent), "set_id long, label long, hub long, linked boolean, n int, probes int, reach int, differences array<long>"),
                  "hub-differences")
    sets = (hubs.drop("hub").join(held.select("set_id", "hub"), "set_id", "left")
            .withColumn("hub", F.coalesce("hub", "set_id")))
    with_hub = held.where("linked and set_id <> hub").select(F.col("set_id").alias("src"), F.col("hub").alias("dst"))
    return (_pairs_between_groups(sets, shingles, percent)
            .unionByName(_pairs_within_groups(held, percent)).unionByName(with_hub))


def _labelled(postings: DataFrame, links: DataFrame) -> DataFrame:
    """The postings with each set's component so far as ``label``."""
    parts = connected_components(links).withColumnRenamed("node", "set_id")
    return (postings.drop("label").join(parts, "set_id", "left")
            .select("token", "set_id", "n", "central", F.coalesce("label", "set_id").alias("label")))


def _candidates(texts: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Postings (token, set_id, n, central) of the sets that may link with another.

    Shingles of one set alone are left out; so is a set with fewer shared
    shingles in its prefix than any partner of a possible size would need. A set is
    the more ``central`` the longer the lists it is on: most so the text that a
    group of near copies was made from.
    """
    postings = texts.mapInArrow(_postings(size, frequent), "token long, set_id long, n long")
    short_id = F.shiftright("set_id", 24)
    shared = (postings.groupBy("token").agg(F.min(short_id).alias("a"), F.max(short_id).alias("b"))
              .where("a <> b").select("token"))
    postings = stored(postings.join(shared, "token", "left_semi").distinct(), "postings")
    least = min(percent / 100 - 1 + PREFIX, 1 - (1 - PREFIX) * 100 / percent)
    lengths = postings.groupBy("token").agg(F.count(F.lit(1)).alias("length"))
    central = (postings.join(lengths, "token").groupBy("set_id", "n")
               .agg(F.count(F.lit(1)).alias("k"), F.sum("length").alias("sum"))
               .where(F.col("k") >= F.col("n") * least)
               .select("set_id", (F.col("sum") / F.col("n")).cast("float").alias("central")))
    return stored(postings.join(central, "set_id"), "candidates")


def linked_sets(texts: DataFrame, sets: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """(node, label): the component of every shingle set that links with another."""
    postings = _candidates(texts, size, percent, frequent)
    wanted = sets.join(postings.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "doc_id")
    shingles = stored(texts.join(wanted, "doc_id").select("set_id", "text")
                      .mapInArrow(_sorted_sets(size), "set_id long, shingles binary"), "shingles")
    postings = postings.withColumn("label", F.col("set_id"))
    links = None
    for k in range(HUB_ROUNDS):
        pairs = _hub_pairs(postings, range(k * HUBS, (k + 1) * HUBS), percent)
        found = stored(_links(pairs, shingles, percent), "set-links")
        links = found if links is None else links.unionByName(found)
        postings = stored(_labelled(postings, links), "candidates")
    return connected_components(links.unionByName(_links(_remaining_pairs(postings, shingles, percent), shingles, percent)))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's
    own included. Documents link when 100 * common >= ``percent`` * union of their
    shingle sets; ``percent`` must be above 75. Texts without words, null texts
    among them, have no shingles and link with nothing. Rows without an id are
    compared with nothing and get no component; rows that repeat an id count as
    one document. Other columns are ignored.
    """
    if percent <= 75:
        raise ValueError(f"percent must be above 75, not {percent}")
    texts = docs.select("doc_id", "text")
    named = texts.where("doc_id is not null")
    summary = stored(texts.mapInArrow(_summary(size), "doc_id long, key long, n long, frequent boolean"), "summary")
    top = (summary.where("frequent").groupBy("key").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "key").limit(FREQUENT).select("key").collect())
    frequent = np.sort(np.array([r["key"] for r in top], dtype=np.int64).view(np.uint64))
    rows = summary.where("not frequent").select("doc_id", F.col("key").alias("set_id"), "n")
    sets = stored(rows.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
                  .where("doc_id is not null"), "sets")
    parts = stored(linked_sets(named, sets, size, percent, frequent).withColumnRenamed("node", "set_id"), "set-parts")
    first = parts.join(sets, "set_id").groupBy("label").agg(F.min("doc_id").alias("first_id"))
    linked = parts.join(first, "label").select("set_id", "first_id")
    groups = (sets.join(linked, "set_id", "left")
              .select("set_id", F.coalesce("first_id", "doc_id").alias("component_id")))
    return (rows.join(groups, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNull(), None)
                    .otherwise(F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")))
                    .alias("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(table_path(folder, "documents")))
