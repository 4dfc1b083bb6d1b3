"""Connected components of a link table, by repeatedly hanging nodes on their smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, so that lost executors cost no rework."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _hung(pairs: DataFrame) -> DataFrame:
    """For directed pairs (node, other): the others and the node itself, each linked to the smallest of them all."""
    lowest = pairs.groupBy("node").agg(F.min("other").alias("lowest"))
    lowest = lowest.select("node", F.least("node", "lowest").alias("lowest"))
    return pairs.join(lowest, "node").select("node", "other", "lowest")


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node except the roots; ``links`` has columns ``node`` and ``other``.

    The root is the smallest node of the component.  Each pass first hangs
    the larger neighbours of every node on its smallest neighbour, then the
    smaller ones, which at least halves long chains; components turn into
    stars and the passes end when nothing changes.  No links give no rows.
    """
    links = links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    links, before = checkpointed(links.distinct()), None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _hung(both).where("other > node").select(F.col("other").alias("node"), F.col("lowest").alias("other"))
        hung = _hung(larger.distinct())
        smaller = hung.select(F.col("other").alias("node"), "lowest").unionByName(hung.select("node", "lowest"))
        smaller = smaller.where("node <> lowest").select("node", F.col("lowest").alias("other"))
        links = checkpointed(smaller.distinct())
        state = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())
        if state == before:
            return links.withColumnRenamed("other", "root")
        before = state
