"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotrend.operators.skew import salted_join
from cotrend.sources.folders import materialize, release_materialized


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, node, parent, parent, node) AS (node, neighbour)")


def _with_min_neighbour(neighbours: DataFrame) -> DataFrame:
    min_neighbours = neighbours.groupBy("node").agg(
        F.least(F.min("neighbour"), "node").alias("smallest")
    )
    return salted_join(neighbours, min_neighbours, ["node"], ["neighbour"])


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(links)).filter(
        "neighbour > node"
    )
    return larger_neighbours.selectExpr(
        "neighbour AS node", "smallest AS parent"
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = _with_min_neighbour(
        links.withColumnRenamed("parent", "neighbour")
    )
    return smaller_neighbours.selectExpr(
        "if(neighbour = smallest, node, neighbour) AS node", "smallest AS parent"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    nodes = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return nodes.filter("smallest < node AND degree > 1").isEmpty()


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each node's component root as ``parent``, given edges ``(node, parent)`` with ``parent < node``.

    The root is the smallest node in the component and has no output row. Each pass halves the length of long paths.
    """
    links = materialize(links)
    while not _is_star_forest(links):
        for star_step in (_large_star, _small_star):
            previous_links = links
            links = materialize(star_step(links))
            release_materialized(previous_links)
    return links
