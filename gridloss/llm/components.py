"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloss.plans.workspace import new_run_folder

# Each table of a round is stored in one file per so many links, and in this many at least.
LINKS_PER_FILE = 100_000
LEAST_FILES = 16


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    In each round every node joins the neighbour that is first in a random order, itself
    included, and links are redrawn between the nodes that were joined.  The order is new
    each round, so long chains shrink as fast as stars.  Links and what each
    node joined are written after every round; a lost executor costs a round at most, and
    nothing passes through the driver.  The number of files follows that of the links, not
    that of the shuffle partitions: local file systems start processes for every file.
    """
    spark = links.sparkSession
    path = new_run_folder(spark, "components")

    def stored(rows: DataFrame, name: str, most_links: int | None = None) -> DataFrame:
        if most_links is not None:
            rows = rows.coalesce(max(LEAST_FILES, most_links // LINKS_PER_FILE))
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    joined, step = None, 0
    n_links = n_first = links.count()
    while step == 0 or n_links:
        order = lambda node: F.struct(F.xxhash64(F.lit(step), node).alias("rank"), node.alias("node"))
        ends = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        first = ends.groupBy("a").agg(F.min(order(F.col("b"))).alias("first"))
        heads = stored(first.select(F.col("a").alias("node"), F.least("first", order(F.col("a")))["node"].alias("head")), f"heads{step}", n_links)
        redrawn = (
            links.join(heads.select(F.col("node").alias("a"), F.col("head").alias("x")), "a")
            .join(heads.select(F.col("node").alias("b"), F.col("head").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        )
        if joined is None:
            joined = heads
        else:
            later = heads.select(F.col("node").alias("head"), F.col("head").alias("next"))
            moved = joined.join(later, "head", "left").select("node", F.coalesce("next", "head").alias("head"))
            joined = stored(moved, f"joined{step}", n_first)
        step += 1
        links = stored(redrawn, f"links{step}", n_links)
        n_links = links.count()
    smallest = joined.groupBy("head").agg(F.min("node").alias("component"))
    return stored(joined.join(smallest, "head").select("node", "component"), "components", n_first)
