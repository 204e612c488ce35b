"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.skew import with_group_totals
from vegloom.llm.rows import stage_and_coalesce


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for the edges ``(a, b)``, where ``root`` is the component's minimum.

    Roots have no row of their own. Both steps need only each node's minimum neighbour, which is
    computed and joined back with salting, so a high-degree node's neighbours are never collected in
    one task. The number of iterations is logarithmic in the longest path, and each step is staged
    before the next.
    """
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    links = stage_and_coalesce(oriented_edges.where("node != root"))
    while not _is_star_forest(links):
        links = stage_and_coalesce(_small_star(stage_and_coalesce(_large_star(links))))
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_links = links.toDF("centre", "other").union(links.select("root", "node"))
    return (
        _with_min_neighbour(symmetric_links)
        .where("other > centre")
        .select(F.col("other").alias("node"), F.least("centre", "least").alias("root"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    node = F.when(F.col("other") == F.col("least"), F.col("centre")).otherwise(
        F.col("other")
    )
    neighbours = _with_min_neighbour(links.toDF("centre", "other"))
    return neighbours.select(
        node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    return with_group_totals(
        links, ["centre"], "other", {"least": (F.min, F.col("other"))}
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.where("points = 1 AND degree > 1").count() == 0
