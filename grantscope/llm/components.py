"""Connected components of a graph given as links, by alternating star contractions.

Each step moves every node's larger neighbours, then its smaller ones, to the smallest
neighbour, until only stars are left. The number of steps grows with the logarithm of the
longest path. Nothing but one summary row a step reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.session import checkpoint_root

LINKS_PER_TASK = 250_000


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a bigint, b bigint); root is the smallest node it reaches.

    Links of a node to itself and links with a null end are ignored.
    """
    checkpoint_root(links.sparkSession)
    high, low = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    stars = links.dropna().filter("a <> b").select(high, low).distinct().checkpoint()
    known = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == known:
            return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
        known = state
        # A step over few links runs in few tasks, however many partitions they came in.
        tasks = 1 + state[0] // LINKS_PER_TASK
        stars = stars.coalesce(tasks)
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        large = both.filter("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.filter("node > root").coalesce(tasks).distinct().coalesce(tasks)
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root"))
        )).alias("link")).select("link.*")
        stars = small.filter("node > root").coalesce(tasks).distinct().coalesce(tasks).checkpoint()
