"""Connected components of a link table, in rounds that grow with the logarithm
of the longest chain.

Each round hangs neighbours on the smallest node nearby: first every node passes
its larger neighbours on to the smallest node it knows, then every node hangs
itself and its smaller neighbours on the smallest of them. Links become stars
whose centres are the smallest nodes of their components. A round's links are
written to the shared work folder and read back, so plans stay short and a lost
executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.sources.tables import stored


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.select(F.explode(F.array(
        F.struct(F.col("src").alias("u"), F.col("dst").alias("v")),
        F.struct(F.col("dst").alias("u"), F.col("src").alias("v")))).alias("e")).select("e.u", "e.v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))


def _to_smaller(links: DataFrame) -> DataFrame:
    down = links.where("src > dst")
    least = down.groupBy("src").agg(F.min("dst").alias("m"))
    moved = down.join(least, "src").where("dst > m").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(least.withColumnRenamed("m", "dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label): each linked node and the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one type; links count both ways,
    loops and nulls are ignored, and nodes without a link to another node do not
    appear. Runs until a round changes nothing.
    """
    links = stored(edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")),
                        F.sum(F.xxhash64("dst", "src").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        links = stored(_to_smaller(_to_larger(links)), "links")
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("label")).distinct()
    return links.select(F.col("src").alias("node"), F.col("dst").alias("label")).unionByName(roots)
