"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from martloom.llm.frames import iteration_materializer
from martloom.operators.joins import join_lookup
from martloom.sources.scratch import materialize


def _min_neighbors(links: DataFrame, key_name: str) -> DataFrame:
    return links.groupBy(col("high").alias(key_name)).agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that node's smallest lower neighbor, if it has one."""
    joined = join_lookup(links, _min_neighbors(links, "low"), ["low"])
    return joined.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest lower neighbor, and reconnect its other lower neighbors to that one."""
    joined = join_lookup(links, _min_neighbors(links, "high"), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low", "low != lowest AS moved"
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node, where the root is the smallest node in its component.

    ``links`` contains (high, low) edges with high > low; duplicates are allowed. The edge count never grows, and the
    number of iterations is roughly logarithmic in the component diameter. Adjacency lists are never collected: minima
    are aggregated map-side and adaptive query execution can split every join, so large components do not cause skew.
    """
    with iteration_materializer(links) as checkpoint:
        links, steps, stable_steps = (
            checkpoint(links.select("high", "low").distinct()),
            0,
            0,
        )
        while stable_steps < 2:
            updated_links = (_small_star if steps % 2 else _large_star)(links)
            links = checkpoint(
                updated_links.groupBy("high", "low").agg(
                    bool_or("moved").alias("moved")
                )
            )
            steps, stable_steps = steps + 1, (
                stable_steps + 1 if links.filter("moved").isEmpty() else 0
            )
        return materialize(links.selectExpr("high AS node", "low AS root"))
