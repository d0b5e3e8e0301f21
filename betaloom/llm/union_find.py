"""Per-task union-find, and distributed merging of the resulting forests into connected components."""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, expr, least

from betaloom.runtime import materialize

LINK_SCHEMA = "node bigint, root bigint"

# Maximum number of edges that fit in a single task's union-find.
MAX_LINKS_PER_TASK = 200_000


class UnionFind:
    """Disjoint-set forest in which the smallest node of each set is its root."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        parents = self.parents
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    def union(self, left: int, right: int) -> None:
        min_root, max_root = sorted((self.find(left), self.find(right)))
        if min_root != max_root:
            self.parents[max_root] = min_root

    def stars(self) -> pa.Table:
        """Return an edge from each non-root node to its root."""
        nodes = list(self.parents)
        return pa.table(
            [nodes, list(map(self.find, nodes))],
            schema=pa.schema({"node": "int64", "root": "int64"}),
        )


def _union_partition_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    forest = UnionFind()
    for batch in batches:
        for node, root in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            forest.union(node, root)
    yield from forest.stars().to_batches()


def follow(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, leaving nodes without a parent unchanged."""
    joined = df.join(parents.toDF(column, "parent"), column, "left")
    return joined.withColumn(column, coalesce("parent", column)).select(*df.columns)


def merge_forests(edges: DataFrame, task_links: int = MAX_LINKS_PER_TASK) -> DataFrame:
    """Map each ``node`` of the (``node``, ``root``) edges to the ``root`` of its connected component.

    Each iteration contracts the graph: a node's parent is the minimum of itself and its neighbours, and edges are
    remapped to the parents. The first iteration orders nodes by id, which collapses the per-task star graphs; later ones
    order by hash, which shortens paths by a constant factor. Once the remaining edges fit in one task, union-find runs.
    """
    edges, parent_maps = materialize(edges, compact=True), []
    if edges.isEmpty():
        return edges
    for step in count():
        endpoints = (
            expr(
                f"(xxhash64({step}, {column}) * {min(step, 1)} AS lot, {column} AS id)"
            )
            for column in edges.columns
        )
        candidates = edges.select(
            explode(array(*edges.columns)).alias("node"),
            least(*endpoints).alias("first"),
        )
        parent_maps.append(
            materialize(
                candidates.groupBy("node").agg(F.min("first")["id"].alias("root"))
            )
        )
        contracted = follow(
            follow(edges, "node", parent_maps[-1]), "root", parent_maps[-1]
        ).filter("node != root")
        edges = materialize(
            contracted.selectExpr(
                "greatest(node, root) AS node", "least(node, root) AS root"
            ).distinct()
        )
        if edges.count() <= task_links:
            break
    roots = parent_maps[0]
    for parents in [
        *parent_maps[1:],
        edges.coalesce(1).mapInArrow(_union_partition_links, LINK_SCHEMA),
    ]:
        roots = follow(roots, "root", parents)
    return materialize(roots)
