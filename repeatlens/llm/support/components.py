"""Connected components via alternating star operations (Kiveris et al. 2014), using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from repeatlens.functions.sql import aliased_columns
from repeatlens.sources.scratch import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map every non-root ``node`` in ``edges`` to its ``root``, the smallest node in its connected component.

    ``edges`` has the columns ``high`` and ``low``, the larger and smaller endpoints. Each iteration roughly halves
    every path and is materialized in the shared directory. Adjacency lists are never collected: minima are aggregated
    before the shuffle, and both joins are between materialized tables, so adaptive query execution splits hot keys.
    """
    edges = materialize(edges.select("high", "low", lit(True).alias("moved")))
    while not edges.filter("moved").isEmpty():
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        # Small-star: reconnect each node's other smaller neighbours to its smallest neighbour.
        small_star_edges = edges.join(parents, "high").select(
            *aliased_columns(
                high="if(low = parent, high, low)", low="parent", moved="low != parent"
            )
        )
        # Pointer jumping: redirect each edge to the parent of its smaller endpoint.
        shortcut_edges = small_star_edges.join(
            parents.withColumnRenamed("high", "low"), "low", "left"
        ).select(
            *aliased_columns(
                high="high",
                low="coalesce(parent, low)",
                moved="moved OR parent IS NOT NULL",
            )
        )
        edges = materialize(
            shortcut_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
    return edges.select(*aliased_columns(node="high", root="low"))
