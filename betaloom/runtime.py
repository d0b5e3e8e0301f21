"""Spark runtime utilities for shared scratch space, materialization, partitioning and concurrent actions."""

import math
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from betaloom.errors import BetaloomError
from betaloom.filesystem import Location, UniqueFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark's default input split size and broadcast join threshold.
SPLIT_BYTES = 128 * 1024 * 1024
BROADCAST_BYTES = 10 * 1024 * 1024

# Number of values that one task can sort or aggregate without spilling.
TASK_CELLS = 5_000_000

# Writer options for high-cardinality betas. Parquet's dictionary encoding of 32-bit numbers gets very slow as it fills.
BETA_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{column}": False
    for column in ("beta", "betas.list.element")
}

# Likewise disable dictionary encoding for line ids, which are unique.
LINE_ID_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary#line_id": False}

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Return a new folder shared by all executors. Its lifetime is the current scratch scope, or else the application."""
    return UniqueFolder(
        _scope.get() or _get_scratch_root(spark, _get_checkpoint_dir(spark)), label
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so they do not accumulate in a long-running application.

    DataFrames built in the block must not be used after it exits.
    """
    folder = UniqueFolder(_get_scratch_root(spark, _get_checkpoint_dir(spark)), "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.delete()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise BetaloomError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="betaloom-"))
    return sc.getCheckpointDir()


@lru_cache(maxsize=8)
def _get_scratch_root(spark: SparkSession, checkpoint_dir: str) -> Location:
    root = UniqueFolder(Location(spark, checkpoint_dir), "betaloom")
    root.keep_until_exit()
    return root


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value. If blocks overlap, the first one entered restores it."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


def materialize(
    rows: DataFrame, compact: bool = False, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Compute a DataFrame once and checkpoint it as Parquet in the shared scratch space.

    The copy survives executor loss and truncates the lineage. Spark also knows its actual size, so a later join
    broadcasts it only if it is small, and otherwise plans a shuffle join whose skewed partitions it can split.

    ``compact`` reduces disk usage for large steps: it uses stronger compression and deletes the upstream shuffle files
    immediately instead of waiting for garbage collection. ``options`` are passed to the Parquet writer.
    """
    return _stored(
        rows, create_scratch_folder(rows.sparkSession, "rows"), compact, options
    )


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark, "rows")
    with scratch_scope(spark):
        return _stored(build(), folder, compact=True)


def _stored(
    rows: DataFrame,
    folder: Location,
    compact: bool,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    writer = rows.write.options(**options or {})
    if compact:
        with session_setting(rows.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
            writer.parquet(folder.uri, compression="zstd")
    else:
        writer.parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def add_stage_boundary(aggregated_df: DataFrame) -> DataFrame:
    """Force a stage boundary after an aggregation that will be joined back on its grouping key.

    Otherwise the aggregation runs inside the join's tasks, and adaptive query execution (AQE) can neither detect that
    it is small enough to broadcast nor split the partitions in which the other side has a hot key.
    """
    return aggregated_df.hint("rebalance")


def get_input_size_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files in bytes."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize a table to join with exploded rows, hinting a broadcast join if it is small and sort-merge otherwise.

    Spark's size estimates ignore the row fan-out of an explode, so without a hint it may broadcast the wrong side.
    """
    lookup_df = materialize(rows)
    return lookup_df.hint(
        "broadcast" if get_input_size_bytes(lookup_df) <= BROADCAST_BYTES else "merge"
    )


def repartition_if_needed(
    rows: DataFrame, *keys: str, min_busy_share: float = 1.0
) -> DataFrame:
    """Repartition a stored table before expensive per-row work if its input splits would leave too many cores idle."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_partitions = cores * min_busy_share
    if (
        get_input_size_bytes(rows) < min_partitions * SPLIT_BYTES
        and len(rows.inputFiles()) < min_partitions
    ):
        return rows.repartition(cores, *keys)
    return rows


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that AQE must not coalesce because its size understates its cost."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_partition_count_for_cells(spark: SparkSession, cells: int) -> int:
    """Return the partition count for shuffling ``cells`` values while keeping the number per task bounded."""
    return max(math.ceil(cells / TASK_CELLS), spark.sparkContext.defaultParallelism)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows. Using Arrow gives it a known size and avoids starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_distinct_values(rows: DataFrame, column: str) -> list[Any]:
    """Collect the sorted distinct values of a low-cardinality column, such as a date or partition column."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
