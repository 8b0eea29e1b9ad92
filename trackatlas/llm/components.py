"""Find connected components of an edge list by alternating large-star and small-star rounds.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond". A round needs only each
node's minimum neighbour, so full adjacency lists are never collected.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least

from trackatlas.operators.joins import lookup_join
from trackatlas.sources.scratch import checkpoint, checkpoint_with_metrics


def _with_min_neighbour(links: DataFrame, endpoint: str) -> DataFrame:
    """Add a ``least`` column: the minimum of the ``endpoint`` node and its neighbours."""
    min_neighbours = links.groupBy(col("node").alias(endpoint)).agg(
        F.min("root").alias("least")
    )
    return lookup_join(links, min_neighbours, [endpoint], "left").withColumn(
        "least", coalesce("least", endpoint)
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each edge's larger endpoint to the minimum neighbour of its smaller endpoint."""
    return _with_min_neighbour(links, "root").selectExpr(
        "node", "least AS root", "least != root AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    return _with_min_neighbour(links, "node").selectExpr(
        "IF(least = root, node, root) AS node",
        "least != root AS moved",
        "least AS root",
    )


def component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its connected component.

    The two columns of ``links`` are the endpoints of an edge, in either order.
    """
    endpoints = greatest(*links.columns).alias("node"), least(*links.columns).alias(
        "root"
    )
    links = checkpoint(links.select(*endpoints).where("node != root"))
    stable_rounds = 0
    for star_step in cycle([_small_star, _large_star]):
        distinct_links = (
            star_step(links).groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        links, metrics = checkpoint_with_metrics(
            distinct_links, moved=count_if("moved")
        )
        links = links.drop("moved")
        stable_rounds = 0 if metrics["moved"] else stable_rounds + 1
        if stable_rounds == 2:
            return links
