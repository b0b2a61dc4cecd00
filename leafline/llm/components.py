"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014).

Each step is an aggregation and a join, so the edges of a high-degree node are never collected in one task.
The number of iterations grows with the logarithm of a component's size rather than with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    least,
    posexplode,
)

from leafline.sources.shared import Materializer


def connected_components(links: DataFrame, keep: Materializer) -> DataFrame:
    """Map each ``node`` in a ``left``-``right`` edge list to its ``root``, the smallest node in its component.

    Root nodes have no output row. ``keep`` materializes each iteration to truncate the lineage.
    """
    edges = links.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("root")
    )
    edges = keep(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = keep(_small_star(keep(_large_star(edges, keep)), keep))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    return (
        endpoints.groupBy("end")
        .agg(expr("max(points) = 1 AND count(*) > 1 AS is_open"))
        .filter("is_open")
        .isEmpty()
    )


def _lowest(edges: DataFrame, join_key: str, keep: Materializer) -> DataFrame:
    # Materialize, because AQE only splits a skewed join if no aggregation feeds it directly.
    return keep(
        edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame, keep: Materializer) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = edges.join(_lowest(edges, "root", keep), "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, keep: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    joined = edges.join(_lowest(edges, "node", keep), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
