"""A uniform shuffle into shards of exact sizes (Gustedt 2003, "Randomized permutations in a coarse grained parallel
environment").

Each source partition is permuted locally. A communication matrix, sampled from the hypergeometric distribution implied
by a uniform permutation, determines how many rows each source sends to each target. After a single exchange, each
target is permuted again. A target is a bounded range of slots in one shard, so no task sorts an entire large shard.

Only built-in Spark functions are used, including for the matrix. All randomness is derived from hashes, so task
retries are deterministic.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from betaloom.runtime import (
    materialize_lookup_table,
    materialize,
    get_shuffle_partition_count,
)

# The low bits of a monotonically increasing ID hold the row number within its partition.
ROW_NUMBER_MASK = (1 << 33) - 1

# Sampling attempts are grouped to limit iterations after the first success. The chance that all fail is below 1e-18.
TRY_GROUPS, TRIES_PER_GROUP = 20, 8

# The width of the sampler's hat (envelope) function is HAT_SLOPE * standard deviation + HAT_MARGIN.
HAT_SLOPE = 2 * math.sqrt(2 / math.e)
HAT_MARGIN = 3 - 2 * math.sqrt(3 / math.e)

# Error of Stirling's approximation to ln Gamma(x) for x = 1..15, where the series expansion is not accurate enough.
STIRLING_ERRORS = [
    math.lgamma(x) - (x - 0.5) * math.log(x) + x - math.log(2 * math.pi) / 2
    for x in range(1, 16)
]


def _let_sql(name: str, body: str, **bindings: str) -> str:
    """Return SQL that evaluates ``bindings`` once and exposes them to ``body`` as fields of the struct ``name``."""
    fields = ", ".join(f"{value} AS {field}" for field, value in bindings.items())
    return f"transform(array(struct({fields})), {name} -> {body})[0]"


def _log_factorial_ratio_sql(count: str, delta: str) -> str:
    """Return SQL for ln((count + delta)! / count!) that is numerically stable for large counts."""

    def stirling_error_sql(x: str) -> str:
        lookup_table = "array({})".format(
            ", ".join(f"{value!r}D" for value in STIRLING_ERRORS)
        )
        series = f"(1 / 12D - (1 / 360D - 1 / 1260D / {x} / {x}) / {x} / {x}) / {x}"
        return f"if({x} > {len(STIRLING_ERRORS)}, {series}, element_at({lookup_table}, int({x})))"

    leading_terms = f"(g.x - 0.5D) * log1p({delta} / g.x) + {delta} * (ln(g.y) - 1)"
    return _let_sql(
        "g",
        f"{leading_terms} + {stirling_error_sql('g.y')} - {stirling_error_sql('g.x')}",
        x=f"{count} + 1D",
        y=f"{count} + {delta} + 1D",
    )


def hypergeometric_sql(draws: str, successes: str, total: str, seed: str) -> str:
    """Return SQL that samples the number of successes in ``draws`` draws from ``total`` items without replacement.

    Uses the ratio-of-uniforms method (Stadlober 1990), which averages two to four attempts for any parameters.
    """

    def uniform_sql(stream_id: int) -> str:
        return f"(shiftrightunsigned(xxhash64(urn.seed, run, attempt, {stream_id}), 12) + 0.5D) / {1 << 52}"

    delta = "(t.outcome - hat.mode)"
    neg_delta = "(hat.mode - t.outcome)"
    cells = {
        "hat.mode": delta,
        "hat.rest + hat.mode": delta,
        "urn.good - hat.mode": neg_delta,
        "urn.draws - hat.mode": neg_delta,
    }
    log_odds_of_mode = " + ".join(
        _log_factorial_ratio_sql(*cell) for cell in cells.items()
    )
    is_accepted = f"t.outcome >= hat.lowest AND t.outcome <= hat.highest AND 2 * ln(t.u) + {log_odds_of_mode} <= 0"
    candidate = f"floor(hat.centre + hat.width * ({uniform_sql(1)} - 0.5D) / ({uniform_sql(0)}))"
    attempt_sql = _let_sql(
        "t", f"if({is_accepted}, t.outcome, NULL)", u=uniform_sql(0), outcome=candidate
    )
    for name, count in [("attempt", TRIES_PER_GROUP), ("run", TRY_GROUPS)]:
        attempt_sql = f"aggregate(sequence(1, {count}), bigint(NULL), (found, {name}) -> coalesce(found, {attempt_sql}))"

    success_prob = "urn.good / greatest(urn.total, 1)"
    variance = f"urn.draws * ({success_prob}) * (1 - {success_prob}) * (urn.total - urn.draws) / greatest(urn.total - 1, 1)"
    sample_sql = _let_sql(
        "hat",
        f"if(hat.lowest = hat.highest, hat.lowest, coalesce({attempt_sql}, hat.mode))",
        lowest="greatest(urn.draws + urn.good - urn.total, 0)",
        highest="least(urn.draws, urn.good)",
        rest="urn.total - urn.draws - urn.good",
        mode="(CAST(urn.draws + 1 AS DECIMAL(19)) * (urn.good + 1)) DIV (urn.total + 2)",
        centre=f"urn.draws * ({success_prob}) + 0.5D",
        width=f"{HAT_SLOPE}D * sqrt({variance} + 0.5D) + {HAT_MARGIN}D",
    )
    return _let_sql(
        "urn", sample_sql, draws=draws, good=successes, total=total, seed=seed
    )


def _random_subset_sql(sample_size: str, seed: str) -> str:
    """Return SQL for the cumulative per-source counts of a uniform sample, given the population's cumulative ``totals``.

    The sources are bisected recursively, and a hypergeometric draw splits each range's sample between its halves.
    """
    n_levels = "length(bin(greatest(size(totals) - 2, 1)))"
    low, middle, high = (
        f"totals[least(shiftleft(2 * i + {k}, width), size(totals) - 1)]"
        for k in range(3)
    )
    split_seed = f"xxhash64({seed}, width, i)"
    left_count = hypergeometric_sql(
        "taken[i + 1] - below", f"{middle} - {low}", f"{high} - {low}", split_seed
    )
    refined_totals = f"transform(taken, (below, i) -> if(i + 1 < size(taken), array(below, below + {left_count}), array(below)))"
    padded_totals = f"aggregate(sequence({n_levels} - 1, 0), array(0L, {sample_size}), (taken, width) -> flatten({refined_totals}))"
    return f"slice({padded_totals}, 1, size(totals))"


def _target_start_offset(target: Column, n_rows: int, n_targets: int) -> Column:
    return call_function("div", target.cast("decimal(19, 0)") * n_rows, lit(n_targets))


def sample_communication_matrix(
    sizes_df: DataFrame, n_rows: int, n_targets: int, seed: int
) -> DataFrame:
    """Sample the matrix's nonzero cells (``source``, ``target``, ``n``), given the row count ``n`` of each ``source``.

    The targets are bisected recursively, and each half samples its rows from its parent range. Ranges are repartitioned
    as their number grows, so only a negligible share of the work runs at low parallelism. Each range lists only the
    sources that send it rows, so the work per level is bounded by the row count, regardless of the matrix size.
    """
    cumulative_df = sizes_df.select(
        struct(
            "source", F.sum("n").over(Window.orderBy("source")).alias("total")
        ).alias("entry")
    )
    ranges_df = cumulative_df.agg(
        sort_array(collect_list("entry")).alias("entries")
    ).selectExpr(
        "0 AS low",
        f"{n_targets} AS high",
        "entries.source AS sources",
        "array_prepend(entries.total, 0L) AS totals",
    )

    def subrange_sql(low: str, high: str, totals: str) -> str:
        nonempty_sources = (
            "filter(sources, (source, i) -> own.totals[i + 1] > own.totals[i])"
        )
        fields = f"{low} AS low, {high} AS high, {nonempty_sources} AS sources, array_distinct(own.totals) AS totals"
        return _let_sql("own", f"struct({fields})", totals=totals)

    right_totals = "zip_with(totals, drawn.totals, (whole, part) -> whole - part)"
    split_sql = f"array({subrange_sql('low', 'middle', 'drawn.totals')}, {subrange_sql('middle', 'high', right_totals)})"
    subranges = inline(
        expr(
            _let_sql(
                "drawn",
                split_sql,
                totals=_random_subset_sql("wanted", f"{seed}L, low, high"),
            )
        )
    )
    left_count = _target_start_offset(
        col("middle"), n_rows, n_targets
    ) - _target_start_offset(col("low"), n_rows, n_targets)
    n_partitions = get_shuffle_partition_count(sizes_df.sparkSession)
    for level in range((n_targets - 1).bit_length()):
        if level and level % 3 == 0 and 1 << level < 64 * n_partitions:
            ranges_df = ranges_df.repartition(min(n_partitions, 1 << level), "low")
        ranges_df = ranges_df.selectExpr(
            "*", "shiftright(low + high, 1) AS middle"
        ).withColumn("wanted", left_count)
        ranges_df = ranges_df.select(subranges).filter("low < high")
    cells = "inline(transform(sources, (source, i) -> struct(source AS source, totals[i + 1] - totals[i] AS n)))"
    return ranges_df.selectExpr(cells, "low AS target")


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, target_rows: int = 100_000
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, with every permutation equally likely.

    Shard sizes differ by at most one row, and slots are contiguous from 0. Assignment ignores row content, so nulls,
    long texts, ties and duplicates need no special handling. Existing ``shard`` and ``slot`` columns are replaced.
    The result is deterministic for a given seed and input partitioning. ``target_rows`` limits the number of rows
    permuted together in each target.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    df = df.drop("shard", "slot")
    source_sort_key = xxhash64(lit(seed), monotonically_increasing_id())
    keyed_df = df.select(struct("*").alias("row"), source_sort_key.alias("lot"))
    # Materialize the ranks so that the matrix and the exchange see the same partitions, even after a failure.
    permuted_df = materialize(
        keyed_df.sortWithinPartitions("lot").select(
            "row",
            spark_partition_id().alias("source"),
            monotonically_increasing_id().bitwiseAND(ROW_NUMBER_MASK).alias("rank"),
        ),
        compact=True,
    )
    sizes_df = permuted_df.groupBy("source").agg(F.count("*").alias("n"))
    last_source, n_rows = sizes_df.agg(F.max("source"), F.sum("n")).fillna(0).first()
    targets_per_shard = max(-(-n_rows // (n_shards * target_rows)), 1)
    n_sources = last_source + 1
    n_targets = n_shards * targets_per_shard

    # Each cell covers a range of its source's ranks. Bucketing by mean cell size turns the range join into an equi-join.
    bucket_size = max(n_rows // (n_sources * n_targets), 1)
    rank_ranges_df = (
        sample_communication_matrix(sizes_df, n_rows, n_targets, seed)
        .withColumn(
            "end", F.sum("n").over(Window.partitionBy("source").orderBy("target"))
        )
        .withColumn(
            "stride",
            expr(
                f"explode(sequence((end - n) div {bucket_size}, (end - 1) div {bucket_size}))"
            ),
        )
    )
    assigned_df = (
        permuted_df.withColumn("stride", expr(f"rank div {bucket_size}"))
        .join(materialize_lookup_table(rank_ranges_df), ["source", "stride"])
        .filter("rank >= end - n AND rank < end")
    )

    target_sort_key = xxhash64(lit(seed), "target", "source", "rank")
    row_offset = (
        row_number().over(
            Window.partitionBy("target").orderBy(target_sort_key, "source", "rank")
        )
        - 1
    )
    shard = expr(f"int(target div {targets_per_shard})")
    first_slot = _target_start_offset(
        col("target"), n_rows, n_targets
    ) - _target_start_offset(shard, n_rows, n_shards)
    return assigned_df.select(
        "row.*", shard.alias("shard"), (first_slot + row_offset).alias("slot")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new Parquet table partitioned by ``shard``, with the rows in each file sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder, compression="zstd"
    )
