"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.session import ensure_checkpoint_dir


def _pairs(first, second, names: tuple[str, str] = ("a", "b")):
    """Two rows (each a pair of columns) from every row."""
    pair = lambda x, y: F.struct(F.col(x).alias(names[0]), F.col(y).alias(names[1]))
    return F.inline(F.array(pair(*first), pair(*second)))


def _settled(links: DataFrame) -> bool:
    """Whether all links (a, b) form stars: each a has one b, which links no further."""
    ends = links.select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (a, b: bigint) with the smallest node they reach.

    Returns (node, label), one row per node with an edge to another node; self-loops and NULL
    ends are ignored and no edges give no rows. Each pass links nodes to smaller neighbours
    (large-star, then small-star), which needs a logarithmic number of passes; every pass is
    checkpointed, so a lost executor repeats one pass at most.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = links.select(_pairs(("a", "b"), ("b", "a")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = larger.join(smallest, "a").select(_pairs(("a", "m"), ("b", "m"))).where("a <> b").distinct().checkpoint()
        if _settled(links):
            return (links.select(_pairs(("a", "b"), ("b", "b"), ("node", "label")))
                    .groupBy("node").agg(F.min("label").alias("label")))
