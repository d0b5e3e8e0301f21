"""Near-duplicate clustering with SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find.

Documents that share an LSH bucket are candidates, but a bucket is never expanded into all of its pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with a few pivots, the lowest node ids in its buckets. This links nearly every group of
   duplicates, with a number of comparisons linear in the group size.
3. A bucket that still spans several groups is unresolved, and its nodes outside the largest group are compared with the
   others. For expensive blocks, an exact overlap bound first prunes nodes that share only a passage or a template,
   and a second bound avoids pairwise comparison of two large groups. Heavily overlapping buckets are merged into
   one block.

Comparisons run in tiles of bounded size, and each tile emits only the links that connect two groups. No candidate pair
is missed.

In the intermediate DataFrames, ``circle`` is the id of a comparison block and ``ask`` flags its probe nodes, which are
compared with every other node in the block.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    first,
    inline,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from betaloom.llm.batches import (
    slice_batches,
    hash_ngrams,
    lengths_to_offsets,
    mark_run_starts,
    hash_words,
)
from betaloom.llm.corpus import select_hashed_texts, content_hash, unique_column_name
from betaloom.llm.superminhash import compute_band_keys, compute_signatures
from betaloom.llm.union_find import LINK_SCHEMA, UnionFind, follow, merge_forests
from betaloom.runtime import materialize_with_cleanup, materialize, add_stage_boundary

SLICE_BYTES = 1 << 19
INITIAL_PIVOTS = 3

# Approximate number of shingles on each side of a tile, including a fixed overhead per node.
TILE_SHINGLES = 500_000
NODE_OVERHEAD_SHINGLES = 100

SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "address": pa.binary(),
        "n_shingles": pa.int64(),
        "set_hash": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)

Counts = int | np.ndarray | Column


@dataclass(frozen=True)
class Similarity:
    """Shingling and LSH settings. Documents are linked if their Jaccard similarity is at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle has ``shingle_words`` words, and a shorter text
    is a single shingle. With 48 bands of 6 slots, the false negative rate at exactly 0.8 is below one in a million.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    band_slots: int = 6

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def is_reached(
        self, intersection_size: Counts, size: Counts, other_size: Counts
    ) -> Counts:
        """Return whether two sets meet the Jaccard threshold. Integer arithmetic keeps the boundary case exact."""
        numerator, denominator = self._ratio
        return denominator * intersection_size >= numerator * (
            size + other_size - intersection_size
        )

    def words(self, text: bytes) -> list[bytes]:
        """Tokenize a text, padding a non-empty result with empty tokens to at least the shingle length."""
        words = text.lower().split()
        return (
            words + [b""] * (self.shingle_words - len(words))
            if 0 < len(words) < self.shingle_words
            else words
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = self.words(text)
        return set(zip(*(words[offset:] for offset in range(self.shingle_words))))

    def hashed_shingles(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = [self.words(text) for text in texts]
        ngram_hashes = hash_ngrams(hash_words(words), self.shingle_words)
        offsets = lengths_to_offsets([len(tokens) for tokens in words])
        counts = np.maximum(np.diff(offsets) - self.shingle_words + 1, 0)
        sorted_hashes = (
            np.sort(ngram_hashes[start : start + count])
            for start, count in zip(offsets, counts)
        )
        return [hashes[mark_run_starts(hashes)] for hashes in sorted_hashes]


def _compute_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            shingle_sets = similarity.hashed_shingles(batch["text"].to_pylist())
            sizes = np.array([len(hashes) for hashes in shingle_sets])
            signatures = compute_signatures(
                np.concatenate(shingle_sets),
                sizes,
                similarity.bands * similarity.band_slots,
            )
            band_keys = compute_band_keys(signatures, similarity.bands).ravel()
            buckets = pa.ListArray.from_arrays(
                np.arange(len(shingle_sets) + 1) * similarity.bands, band_keys
            )
            set_hashes = [
                hashlib.blake2b(hashes, digest_size=16).digest()
                for hashes in shingle_sets
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["address"], sizes, set_hashes, buckets],
                schema=SKETCH_SCHEMA,
            )

    return docs.mapInArrow(sketch_batches, from_arrow_schema(SKETCH_SCHEMA))


class _ShingleIndex:
    """Inverted index that computes a query set's intersection size with all indexed shingle sets at once.

    Counts for shingles found in most sets are precomputed, so a shared template adds no cost to a comparison.
    """

    def __init__(self, shingle_sets: list[np.ndarray]):
        order = np.argsort(hashes := np.concatenate(shingle_sets))
        self.hashes = hashes[order]
        self.count = len(shingle_sets)
        self.owners = np.repeat(
            np.arange(self.count), [len(shingles) for shingles in shingle_sets]
        )[order]
        run_starts = np.flatnonzero(mark_run_starts(self.hashes))
        self.common = self.hashes[
            run_starts[2 * np.diff(run_starts, append=len(hashes)) > self.count]
        ]
        self.common_held = self._held(self.common)

    def shared_with(self, other: np.ndarray) -> np.ndarray:
        extra = np.setdiff1d(other, self.common, True)
        missing = np.setdiff1d(self.common, other, True)
        return self.common_held + self._held(extra) - self._held(missing)

    def _held(self, shingles: np.ndarray) -> np.ndarray:
        starts, ends = (
            np.searchsorted(self.hashes, shingles, side) for side in ("left", "right")
        )
        offsets = lengths_to_offsets(ends - starts)
        positions = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(
            offsets[-1]
        )
        return np.bincount(self.owners[positions], minlength=self.count)


def _link_tile(nodes: pa.Table, similarity: Similarity) -> pa.Table:
    """Return a forest linking groups where a probe node (``asks``) is similar to an indexed node (``answers``).

    Intersections are counted on hashes for all indexed nodes at once, then links are verified on the unhashed shingles.
    """
    texts = nodes["text"].to_pylist()
    groups = nodes["group"].to_numpy()
    forest = UnionFind()
    probes, indexed = (
        np.flatnonzero(nodes[role].to_numpy()) for role in ("asks", "answers")
    )
    if not len(probes) or not len(indexed):
        return forest.stars()
    shingle_sets = similarity.hashed_shingles(texts)
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    index = _ShingleIndex([shingle_sets[i] for i in indexed])
    for probe in probes:
        matches = indexed[
            similarity.is_reached(
                index.shared_with(shingle_sets[probe]), sizes[probe], sizes[indexed]
            )
        ]
        matches = matches[groups[matches] != groups[probe]]
        probe_shingles = similarity.shingles(texts[probe]) if len(matches) else None
        for match in matches:
            if forest.find(groups[probe]) != forest.find(groups[match]):
                match_shingles = similarity.shingles(texts[match])
                if similarity.is_reached(
                    len(probe_shingles & match_shingles),
                    len(probe_shingles),
                    len(match_shingles),
                ):
                    forest.union(groups[probe], groups[match])
    return forest.stars()


def _node_weight() -> Column:
    return col("n_shingles") + NODE_OVERHEAD_SHINGLES


def _tile_count(weight: Column) -> Column:
    return ceil(F.sum(weight) / TILE_SHINGLES)


def _links(circles: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare probe nodes with the rest of their block and return the links as forests over ``group`` ids."""
    probe_parts, other_parts = (
        _tile_count(when(col("ask") == is_probe, _node_weight()).otherwise(0))
        for is_probe in (True, False)
    )
    tile_grids = (
        circles.groupBy("circle")
        .agg(probe_parts.alias("asking"), (probe_parts + other_parts).alias("parts"))
        .where("asking > 0")
    )
    # Probe nodes go into the first partitions of a block. Each of those forms a tile with itself and every later one.
    partition_expr = "if(ask, pmod(xxhash64(node), asking), asking + pmod(xxhash64(node), parts - asking)) AS part"
    return (
        circles.join(add_stage_boundary(tile_grids), "circle")
        .selectExpr("*", partition_expr)
        .join(texts, "node")
        .selectExpr("*", "explode(sequence(0, if(ask, parts, asking) - 1)) AS other")
        .withColumn("tile", expr("least(part, other) * parts + greatest(part, other)"))
        .withColumns({"asks": expr("part <= other"), "answers": expr("part >= other")})
        .select("circle", "tile", "group", "text", "asks", "answers")
        .groupBy("circle", "tile")
        .applyInArrow(lambda nodes: _link_tile(nodes, similarity), LINK_SCHEMA)
    )


def _build_pivot_blocks(members: DataFrame) -> DataFrame:
    """Build one block per pivot, with the pivot as its probe. Each node joins the blocks of its first few pivots."""
    pivot = struct(col("pivot").alias("circle"), "pivot_shingles")
    first_pivots = F.slice(sort_array(collect_set(pivot)), 1, INITIAL_PIVOTS)
    return (
        members.where("node != pivot")
        .groupBy("node", "n_shingles")
        .agg(inline(first_pivots))
        .selectExpr(
            "circle",
            "stack(2, node, n_shingles, circle, pivot_shingles) AS (node, n_shingles)",
        )
        .distinct()
        .selectExpr("*", "node AS group", "node = circle AS ask")
    )


def _build_unresolved_blocks(members: DataFrame) -> DataFrame:
    """Build blocks from multi-group buckets, keyed by each bucket's largest group. The other nodes are the probes."""
    group_sizes = members.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    buckets = group_sizes.groupBy("bucket").agg(
        expr("min_by(group, (-n, group)) AS circle"), F.count("*").alias("groups")
    )
    return (
        members.join(add_stage_boundary(buckets.where("groups > 1")), "bucket")
        .selectExpr("circle", "node", "n_shingles", "group", "group != circle AS ask")
        .distinct()
    )


def _merge_overlapping_blocks(circles: DataFrame) -> DataFrame:
    """Merge blocks that share nodes when that lowers the estimated cost, so their pairs are compared only once.

    Texts generated from one template are bucketed independently in every band, so they end up in dozens of blocks.
    """

    def estimate_cost(rows: DataFrame, *keys: str) -> DataFrame:
        # Shuffling a node to a block costs about as much as NODE_OVERHEAD_SHINGLES comparisons.
        return rows.groupBy(*keys).agg(
            (
                (count_if("ask") + NODE_OVERHEAD_SHINGLES) * F.sum(_node_weight() / 1.0)
            ).alias("work")
        )

    first_blocks = add_stage_boundary(
        circles.groupBy("node").agg(F.min("circle").alias("first"))
    )
    merge_targets = add_stage_boundary(
        circles.join(first_blocks, "node")
        .groupBy("circle")
        .agg(F.min("first").alias("hub"))
    )
    with_targets = materialize(circles.join(merge_targets, "circle"))
    unmerged_costs = (
        estimate_cost(with_targets, "hub", "circle")
        .groupBy("hub")
        .agg(F.sum("work").alias("apart"))
    )
    members = with_targets.groupBy("hub", "node", "n_shingles").agg(
        bool_or("ask").alias("ask")
    )
    cheaper_merges = add_stage_boundary(
        estimate_cost(members, "hub").join(unmerged_costs, "hub").where("work < apart")
    )
    merged = with_targets.join(cheaper_merges, "hub", "left").withColumn(
        "circle", expr("if(work IS NULL, circle, hub)")
    )
    return merged.groupBy("circle", "node", "n_shingles", "group").agg(
        bool_or("ask").alias("ask")
    )


def _compute_overlaps(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Count each node's shingles that also occur in another group (``overlap``). Nodes with no overlap are omitted.

    Nodes in groups larger than a tile also get ``large_overlap``, the same count against the other large groups only.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            shingle_sets = similarity.hashed_shingles(batch["text"].to_pylist())
            exploded = batch.drop_columns("text").take(
                np.repeat(
                    np.arange(len(shingle_sets)),
                    [len(hashes) for hashes in shingle_sets],
                )
            )
            yield exploded.append_column(
                "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
            )

    size_flags = add_stage_boundary(
        nodes.groupBy("group").agg((_tile_count(_node_weight()) > 1).alias("large"))
    )
    node_texts = (
        nodes.join(size_flags, "group")
        .join(texts, "node")
        .select("node", "group", "large", "text")
    )
    shingles = node_texts.mapInArrow(
        explode_shingles, "node bigint, group bigint, large boolean, shingle bigint"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(group) < max(group) AS common"),
        expr(
            "min(group) FILTER (WHERE large) < max(group) FILTER (WHERE large) AS common_to_large"
        ),
    )
    large_overlap = expr(
        "if(bool_or(large), count_if(common_to_large), NULL) AS large_overlap"
    )
    shared_shingles = shingles.join(
        add_stage_boundary(shingle_flags.where("common")), "shingle"
    )
    return shared_shingles.groupBy("node").agg(
        F.count("*").alias("overlap"), large_overlap
    )


def _prune_by_overlap(
    circles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop nodes whose overlap with all other groups combined is too small to meet the similarity threshold.

    The smaller of two linked nodes has enough overlap to match a node of its own size. It is therefore also sufficient
    to probe with only such nodes from large groups, plus all nodes from small groups. Each block uses the cheaper of
    the two probe sets.

    Pruning applies only to blocks whose probe nodes exceed one tile, where the tile count would grow quadratically.
    """
    large_blocks = (
        circles.where("ask")
        .groupBy("circle")
        .agg(_tile_count(_node_weight()).alias("rows"))
        .where("rows > 1")
    )
    if large_blocks.isEmpty():
        return circles
    flagged = circles.join(materialize(large_blocks), "circle", "left")
    size = col("n_shingles")
    overlaps = _compute_overlaps(
        flagged.where("rows > 1").select("node", "group", "n_shingles").distinct(),
        texts,
        similarity,
    )
    has_enough_overlap = similarity.is_reached(col("overlap"), col("overlap"), size)
    may_link = coalesce(
        similarity.is_reached(col("large_overlap"), size, size), lit(True)
    )
    pruned = flagged.join(overlaps, "node", "left").where(
        isnull("rows") | has_enough_overlap
    )
    pruned = materialize(pruned.select(*circles.columns, may_link.alias("may_link")))

    cost_saving = F.sum(_node_weight() * expr("int(ask) - int(may_link)")).alias(
        "saving"
    )
    with_savings = pruned.join(
        add_stage_boundary(pruned.groupBy("circle").agg(cost_saving)), "circle"
    )
    return materialize(
        with_savings.withColumn("ask", expr("if(saving > 0, may_link, ask)")).select(
            *circles.columns
        )
    )


def _group_nodes(
    nodes: DataFrame, rows: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add a ``group`` column identifying each node's connected component."""
    banded = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    pivots = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"),
        min_by("n_shingles", "node").alias("pivot_shingles"),
        F.count("*").alias("n"),
    )
    members = materialize(
        banded.join(add_stage_boundary(pivots.where("n > 1").drop("n")), "bucket"),
        compact=True,
    )
    candidates = add_stage_boundary(
        nodes.join(members.select("node").distinct(), "node").select("node", "address")
    )
    candidate_rows = rows.join(candidates, "address")
    texts = materialize(
        candidate_rows.groupBy("node").agg(first("text").alias("text")), compact=True
    )

    roots = merge_forests(_links(_build_pivot_blocks(members), texts, similarity))
    members, nodes = (
        follow(df.withColumn("group", col("node")), "group", roots)
        for df in (members, nodes)
    )
    blocks = materialize(
        _merge_overlapping_blocks(
            _prune_by_overlap(
                materialize(_build_unresolved_blocks(members)), texts, similarity
            )
        )
    )
    return follow(nodes, "group", merge_forests(_links(blocks, texts, similarity)))


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``address`` (the content hash), ``n_shingles``, ``component_id`` and ``leads`` for each row.

    ``component_id`` is the smallest id in the connected component. ``leads`` flags the representative rows: those with
    that id and, if it has several texts, the smallest content hash. Null ids sort last. A text with no words is never
    linked, so it is the representative of its own component. Long texts are compared without truncation.
    """
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _find_connected_components(docs, similarity)
    )


def _find_connected_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    hashed_texts = select_hashed_texts(docs)
    sketches = materialize(
        _compute_sketches(hashed_texts, similarity).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "address")
    nodes = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("set_hash", "n_shingles")
        .agg(
            F.min("row").alias("node"),
            F.min(sort_key).alias("leader"),
            first("buckets").alias("buckets"),
        )
        .withColumn("address", col("leader.address"))
    )
    grouped = _group_nodes(nodes, hashed_texts, similarity).select(
        "set_hash", "group", "leader"
    )
    representatives = add_stage_boundary(
        grouped.groupBy("group").agg(F.min("leader").alias("leader"))
    )
    representative_by_set = add_stage_boundary(
        grouped.drop("leader").join(representatives, "group")
    )
    return sketches.join(representative_by_set, "set_hash", "left").select(
        "doc_id",
        "address",
        "n_shingles",
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
        coalesce(col("leader") == sort_key, lit(True)).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Rows with no words are all kept. Ties between rows with the same id and text are broken arbitrarily.
    """
    representatives = materialize(
        group_near_duplicates(docs, similarity)
        .where("leads")
        .groupBy("doc_id", "address")
        .agg((count_if(col("n_shingles") > 0) > 1).alias("repeated"))
    )

    def select_matching_docs(keys: DataFrame) -> DataFrame:
        join_condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
            content_hash(docs["text"]) == keys["address"]
        )
        return docs.join(keys, join_condition, "left_semi")

    unique_docs = select_matching_docs(representatives.where("NOT repeated"))
    duplicate_keys = representatives.where("repeated")
    if duplicate_keys.isEmpty():
        return unique_docs
    hash_column = unique_column_name(docs, "address")
    return unique_docs.union(
        select_matching_docs(duplicate_keys)
        .withColumn(hash_column, content_hash("text"))
        .dropDuplicates([hash_column])
        .drop(hash_column)
    )
