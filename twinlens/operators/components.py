"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinlens.sources.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``links`` has the columns ``a`` and ``b``, both numbers or both strings;
    returns (``node``, ``component``).  Rows with a null or with twice the same node are
    ignored, repeated rows do no harm, and no links give no rows.

    Each pass hangs every node's larger neighbours on its smallest one, then
    hangs the node and its smaller neighbours there too, until all links lead
    straight to the smallest node of a component.  The number of passes grows
    with the logarithm of the number of nodes.  Minima are combined in each
    task before the shuffle, so a node with very many links is no burden.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = after
        links = stored(_hang_smaller(_hang_larger(links)), "links")


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of it and its neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("smallest"))
    return (
        links.select(F.col("a").alias("larger"), F.col("b").alias("a"))
        .join(smallest, "a", "left")
        .select(F.col("larger").alias("a"), F.coalesce("smallest", "a").alias("b"))
        .distinct()
    )


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    smallest = links.groupBy("a").agg(F.min("b").alias("smallest"))
    return (
        links.join(smallest, "a")
        .select(F.explode(F.array("a", "b")).alias("a"), F.col("smallest").alias("b"))
        .where("a <> b")
        .distinct()
    )
