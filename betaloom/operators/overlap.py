"""Finds indices with overlapping members using an exact set-similarity join, and groups them into families.

A self-join on symbol would pair nearly all indices through a few widely held stocks. Prefix filtering (Chaudhuri et
al. 2006; Xiao et al. 2008) avoids that with no false negatives: with symbols ordered by ascending frequency, two sets
that meet the overlap threshold must share a symbol in their prefixes. Indices with identical members are deduplicated
into one basket and compared only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from betaloom.operators.components import connected_components
from betaloom.operators.fan_out import salted_join
from betaloom.runtime import materialize, add_stage_boundary

MIN_SHARED = 5
MIN_JACCARD = 0.5

# A symbol in the prefixes of more baskets than this may indicate a large cluster of near-duplicates.
HOT_SYMBOL_THRESHOLD = 200

# Number of hash buckets used to break ties between equally frequent symbols.
_NUM_BUCKETS = 256

# Prevents floating-point error from rounding an integer bound up to the next integer.
_EPSILON = 1e-9


def find_overlapping_pairs(
    members: DataFrame, min_shared: int = MIN_SHARED, min_jaccard: float = MIN_JACCARD
) -> DataFrame:
    """Return all index pairs that meet both the shared member count and the Jaccard similarity thresholds."""
    indices, baskets = _deduplicate_baskets(members)
    indices = indices.filter(col("size") >= min_shared)
    self_pairs = indices.selectExpr(
        "basket AS basket_a", "basket AS basket_b", "size AS shared"
    ).distinct()
    pairs = (
        _BasketSimilarityJoin(baskets, min_shared, min_jaccard)
        .all_pairs()
        .unionByName(self_pairs)
    )
    for side in "ab":
        index_lookup = indices.select(
            col("basket").alias(f"basket_{side}"),
            struct("index_name", "size").alias(side),
        )
        pairs = salted_join(pairs, index_lookup, f"basket_{side}", side)
    first = least("a", "b")
    second = greatest("a", "b")
    return pairs.filter("basket_a != basket_b OR a < b").select(
        first.index_name.alias("index_a"),
        second.index_name.alias("index_b"),
        first["size"].alias("members_a"),
        second["size"].alias("members_b"),
        "shared",
        expr("shared / (a.size + b.size - shared) AS jaccard"),
    )


def find_index_families(
    members: DataFrame,
    min_shared: int = MIN_SHARED,
    min_jaccard: float = MIN_JACCARD,
    crowd_size: int = HOT_SYMBOL_THRESHOLD,
) -> DataFrame:
    """Label each index with the smallest index name and the size of its connected component in the overlap graph."""
    indices, baskets = _deduplicate_baskets(members)
    edges = (
        _BasketSimilarityJoin(baskets, min_shared, min_jaccard)
        .connecting_pairs(crowd_size)
        .select("basket_a", "basket_b")
    )
    components = connected_components(edges).withColumnRenamed("node", "basket")
    default_component = when(col("size") >= min_shared, col("basket")).otherwise(
        col("index_name")
    )
    labelled = indices.join(components, "basket", "left").select(
        "index_name", coalesce("component", default_component).alias("component")
    )
    families = labelled.groupBy("component").agg(
        F.min("index_name").alias("family"), count("*").alias("family_size")
    )
    return labelled.join(materialize(families), "component").drop("component")


def _deduplicate_baskets(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the index-to-basket mapping and each basket's symbols. A basket's ID is its smallest index name."""
    members = materialize(members)
    # Two independent 64-bit digests identify a set without ever collecting it.
    digests = {
        f"digest{seed}": bit_xor(xxhash64(lit(seed), "symbol")) for seed in (1, 2)
    }
    signatures = members.groupBy("index_name").agg(
        count("*").alias("size"),
        *(digest.alias(name) for name, digest in digests.items()),
    )
    basket_ids = signatures.groupBy("size", *digests).agg(
        F.min("index_name").alias("basket")
    )
    labelled = signatures.join(add_stage_boundary(basket_ids), ["size", *digests])
    indices = materialize(labelled.select("index_name", "basket", "size"))
    return indices, members.join(
        indices.filter("index_name = basket"), "index_name"
    ).drop("index_name")


class _BasketSimilarityJoin:
    """Finds pairs of distinct baskets that meet the thresholds, as ``basket_a``, ``basket_b`` and ``shared``."""

    def __init__(self, baskets: DataFrame, min_shared: int, min_jaccard: float):
        self.min_shared = min_shared
        self.min_jaccard = min_jaccard
        self.symbols = baskets.select("basket", "symbol")
        overlap_lower_bound = self._needed(col("size"), col("size") * min_jaccard)
        self.prefixes = materialize(
            _with_suffix_length(baskets).filter(col("remaining") >= overlap_lower_bound)
        )

    def all_pairs(self) -> DataFrame:
        """Return every matching pair exactly once."""
        candidates = self._as_smaller(self.prefixes).join(
            _add_column_suffix(self.prefixes, "b"), "symbol"
        )
        return self._verified(self._ordered(candidates))

    def connecting_pairs(self, crowd_size: int) -> DataFrame:
        """Return enough pairs to preserve the connected components, without comparing all near-duplicates pairwise.

        Baskets that share a hot symbol are first compared with a single anchor basket. This forms groups, and the
        exact search then only needs to check pairs from different groups.
        """
        symbol_stats = self.prefixes.groupBy("symbol").agg(
            min_by("basket", xxhash64("basket")).alias("basket"),
            count("*").alias("holders"),
        )
        anchors = self.prefixes.join(
            symbol_stats.filter(col("holders") > crowd_size),
            ["symbol", "basket"],
            "left_semi",
        )
        if anchors.isEmpty():
            return self.all_pairs()

        anchor_candidates = (
            _add_column_suffix(anchors, "a")
            .join(_add_column_suffix(self.prefixes, "b"), "symbol")
            .filter("basket_a != basket_b")
        )
        anchor_pairs = materialize(self._verified(anchor_candidates))
        groups = connected_components(anchor_pairs.select("basket_a", "basket_b")).toDF(
            "basket", "group"
        )
        grouped_prefixes = materialize(
            self.prefixes.join(groups, "basket", "left").withColumn(
                "group", coalesce("group", "basket")
            )
        )
        cross_group_candidates = (
            self._as_smaller(grouped_prefixes)
            .join(
                _add_column_suffix(
                    grouped_prefixes.select("symbol", "group").distinct(), "b"
                ),
                "symbol",
            )
            .filter("group_a != group_b")
            .join(_add_column_suffix(grouped_prefixes, "b"), ["symbol", "group_b"])
        )
        return anchor_pairs.union(self._verified(self._ordered(cross_group_candidates)))

    def _needed(self, size_a: Column, size_b: Column) -> Column:
        jaccard_bound = ceil(
            (size_a + size_b) * (self.min_jaccard / (1 + self.min_jaccard)) - _EPSILON
        )
        return greatest(jaccard_bound, lit(self.min_shared))

    def _as_smaller(self, prefixes: DataFrame) -> DataFrame:
        """Shorten the prefixes for a pair's smaller basket, which needs at least the overlap of an equal-sized pair."""
        return _add_column_suffix(
            prefixes.filter(col("remaining") >= self._needed(col("size"), col("size"))),
            "a",
        )

    @staticmethod
    def _ordered(candidates: DataFrame) -> DataFrame:
        return candidates.filter(
            "size_a < size_b OR (size_a = size_b AND basket_a < basket_b)"
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Prune candidates with a positional filter, then keep those whose exact overlap meets the thresholds."""
        required_overlap = self._needed(col("size_a"), col("size_b"))
        return (
            candidates.filter(least("remaining_a", "remaining_b") >= required_overlap)
            .select("basket_a", "basket_b", required_overlap.alias("needed"))
            .distinct()
            .join(_add_column_suffix(self.symbols, "a"), "basket_a")
            .join(_add_column_suffix(self.symbols, "b"), ["basket_b", "symbol"])
            .groupBy("basket_a", "basket_b", "needed")
            .agg(count("*").alias("shared"))
            .filter("shared >= needed")
            .drop("needed")
        )


def _with_suffix_length(baskets: DataFrame) -> DataFrame:
    """Add ``remaining``, the number of symbols at or after each one in its basket, ordered by ascending frequency.

    Symbols are counted in bands of equal frequency and bucket, so no window holds all members of a very large index.
    Counting a whole band as remaining can only admit more candidates.
    """
    frequencies = materialize(
        baskets.groupBy("symbol").agg(count("*").alias("holders")).filter("holders > 1")
    )
    shared_symbols = baskets.join(frequencies, "symbol").withColumn(
        "bucket", pmod(xxhash64("symbol"), lit(_NUM_BUCKETS))
    )
    band_keys = ["basket", "holders", "bucket"]
    suffix_window = Window.partitionBy("basket").orderBy(
        desc("holders"), desc("bucket")
    )
    bands = (
        shared_symbols.groupBy(*band_keys)
        .count()
        .select(*band_keys, F.sum("count").over(suffix_window).alias("remaining"))
    )
    return shared_symbols.join(bands, band_keys).select(
        "symbol", "basket", "size", "remaining"
    )


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {column: f"{column}_{suffix}" for column in df.columns if column != "symbol"}
    )
