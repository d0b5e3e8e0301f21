"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, struct, xxhash64

from betaloom.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with a representative node of its ``component``.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then contracts the edges
    onto those representatives. A clique collapses in one iteration and a path shrinks by a constant factor, so the
    number of iterations is logarithmic in the length of the longest path.
    """
    edges, mappings = materialize(edges.toDF("node", "other")), []
    for step in count():
        endpoints = edges.selectExpr(
            "explode(array(node, other)) AS end", "node", "other"
        )
        priority = least(
            *(
                struct(xxhash64(lit(step), col), F.col(col).alias("name"))
                for col in edges.columns
            )
        )
        mapping = endpoints.groupBy(F.col("end").alias("node")).agg(
            F.min(priority)["name"].alias("component")
        )
        mappings.append(mapping := materialize(mapping))
        edges = materialize(
            edges.join(mapping, "node")
            .join(mapping.toDF("other", "other_component"), "other")
            .filter("component != other_component")
            .selectExpr(
                "least(component, other_component) AS node",
                "greatest(component, other_component) AS other",
            )
            .distinct()
        )
        if edges.isEmpty():
            break

    labels = mappings[0]
    for mapping in mappings[1:]:
        labels = labels.join(
            mapping.toDF("component", "moved"), "component", "left"
        ).select("node", coalesce("moved", "component").alias("component"))
    return labels if len(mappings) == 1 else materialize(labels)
