"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohazard.storage import stored


def _hang_on_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them (or to the
    node itself, if that is smaller)."""
    near = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger_only:
        near = near.union(links.select("b", "a"))
    least = near.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    joined = near.join(least.hint("merge"), "node")
    if larger_only:
        out = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        out = (joined.where(F.col("other") != F.col("least")).select(F.col("other").alias("a"), F.col("least").alias("b"))
               .union(least.select("node", "least")))
    return out.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For every node that has links: node and root, the smallest node that
    can be reached from it.

    ``links`` has two comparable columns a and b; direction, repeats and
    loops don't matter.  Each round links neighbours to their smallest common
    neighbour, first those larger than a node and then those smaller, until
    every component is a star; long chains take logarithmically many rounds.
    No group is gathered in one task: rounds are minima and joins.  Stored
    links are far smaller than the same links in memory, so Spark would take
    them for small enough to pass through its driver; the joins rule that out."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links = stored(links, "links")
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        state = now
        links = stored(_hang_on_smallest(_hang_on_smallest(links, True), False), "links")
