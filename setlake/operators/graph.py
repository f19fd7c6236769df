"""Graph traversal to arbitrary depth.

Both operators double the maximum path length in each iteration, so a chain of ``n`` edges
takes about ``log2(n)`` joins. Each iteration is materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from setlake.operators.joins import skew_join
from setlake.operators.materialize import materialize


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every ``start`` and ``end`` connected by one or more edges, with the shortest path length as ``depth``.

    Cycles are supported: a node on a cycle reaches itself.
    """
    paths = materialize(edges.select("start", "end", lit(1).alias("depth")).distinct())
    max_depth = 1
    # A shortest path longer than max_depth begins with a shortest path of exactly that length.
    while not (frontier := paths.filter(col("depth") == max_depth)).isEmpty():
        extended = _extend_paths(frontier.drop("depth"), paths).withColumn(
            "depth", col("depth") + max_depth
        )
        paths = materialize(
            paths.unionByName(extended)
            .groupBy("start", "end")
            .agg(F.min("depth").alias("depth"))
        )
        max_depth *= 2
    return paths


def sum_path_weights(edges: DataFrame) -> DataFrame:
    """For each ``start`` and ``end``, sum the product of ``weight`` along every path into ``total``.

    The graph must be acyclic. Paths are never enumerated, so their number does not affect the cost.
    """
    # ``at_span`` is the part of the total that comes from paths of the current maximum length.
    weight = F.sum("weight")
    paths = materialize(
        edges.groupBy("start", "end").agg(
            weight.alias("total"), weight.alias("at_span")
        )
    )
    while not (frontier := paths.filter(col("at_span").isNotNull())).isEmpty():
        prefixes = frontier.select("start", "end", col("at_span").alias("factor"))
        extended = _extend_paths(prefixes, paths).select(
            "start",
            "end",
            *((col("factor") * col(name)).alias(name) for name in ("total", "at_span")),
        )
        paths = materialize(
            extended.unionByName(paths.drop("at_span"), allowMissingColumns=True)
            .groupBy("start", "end")
            .agg(F.sum("total").alias("total"), F.sum("at_span").alias("at_span"))
        )
    return paths.drop("at_span")


def _extend_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Join each prefix path to every suffix path that starts at its end node."""
    return skew_join(
        prefixes.withColumnRenamed("end", "via"),
        suffixes.withColumnRenamed("start", "via"),
        ["via"],
    ).drop("via")
