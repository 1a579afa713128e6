"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from lexitally.session import default_settings
from lexitally.storage.scratch import materialize, estimate_task_count

# The centre of a large component is a hot join key. Force Spark to split the skewed partition
# even if that requires an extra shuffle.
_SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

_EDGE_BYTES_PER_TASK = 4 << 20


def _partition_by_edge_size(edges: DataFrame, df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to suit the size of ``edges``, which often needs far fewer tasks than the corpus."""
    return df.coalesce(estimate_task_count(edges, _EDGE_BYTES_PER_TASK))


def _find_min_parents(edges: DataFrame) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    return materialize(_partition_by_edge_size(edges, min_parents)).hint("merge")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent, if it has one."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    new_parent = coalesce("least", "parent").alias("parent")
    new_edges = edges.join(grandparents, "parent", "left").select("node", new_parent)
    return materialize(_partition_by_edge_size(edges, new_edges))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    endpoints = explode(array("node", "parent")).alias("node")
    new_edges = edges.join(_find_min_parents(edges), "node").select(
        endpoints, col("least").alias("parent")
    )
    distinct_edges = (
        _partition_by_edge_size(edges, new_edges).where("node != parent").distinct()
    )
    return materialize(_partition_by_edge_size(edges, distinct_edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return (
        _partition_by_edge_size(edges, degrees).where("is_child = 1 AND n > 1").count()
        == 0
    )


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``pairs`` is an edge list with columns ``left`` and ``right``. The number of iterations is
    logarithmic in the component size, the edge count never grows, and each step is materialized.
    """
    larger = greatest("left", "right")
    smaller = least("left", "right")
    edges = pairs.where("left != right").select(
        larger.alias("node"), smaller.alias("parent")
    )
    with default_settings(pairs.sparkSession, _SKEW_JOIN_CONF):
        edges = materialize(edges)
        while not _is_star_forest(edges):
            edges = _small_star(_large_star(edges))
    return edges.withColumnRenamed("parent", "root")
