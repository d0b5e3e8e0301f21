"""Shared streaming utilities: an available-now query runner and tables written per micro-batch.

Spark's checkpoint records the input files of each batch and replays any batch that did not finish. Batch writes are
idempotent (each overwrites the previous attempt), so a job can stop at any point without losing or duplicating rows.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from betaloom.filesystem import Location, UniqueFolder
from betaloom.operators.ranking import first_n_per_group
from betaloom.runtime import scratch_scope, repartition_if_needed, get_input_size_bytes
from betaloom.sinks.parquet_table import ParquetTable, write_partitioned
from betaloom.sinks.publishing import publish
from betaloom.sources.drop import FileDrop

# Batch ID for the initial state, which is logged before the first micro-batch.
BEFORE_FIRST_BATCH = -1


def drain(
    stream: DataFrame,
    checkpoint: Location,
    handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Process, in micro-batches, all data that has arrived since the last run with this checkpoint."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(checkpoint.spark):
            handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint.uri
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


class ArrivalLog:
    """Log of all received rows, partitioned by a key (date or file) and then by batch.

    A batch reads only the key partitions it affects. Input that is already ``clustered`` by key, such as the lines of
    a file, is written without a shuffle.
    """

    def __init__(
        self,
        location: Location,
        key: str,
        schema: StructType | str,
        sort_by: Sequence[str] = (),
        clustered: bool = False,
    ):
        self.location = location
        self.key = key
        self.schema = schema
        self.sort_by = sort_by
        self.clustered = clustered

    def append(self, df: DataFrame, batch_id: int) -> list[str]:
        """Write a batch to the log and return its distinct partition key values."""
        staging = UniqueFolder(self.location, "_staging")
        write_partitioned(df, staging, self.key, self.sort_by, self.clustered)
        partition_dirs = staging.matches(f"{self.key}=*")
        for name in partition_dirs:
            (self.location / name).make_folder()
            publish(self.location / name, {f"batch={batch_id}": staging / name})
        staging.delete()
        return [name.partition("=")[2] for name in partition_dirs]

    def keys(self) -> list[str]:
        return [
            name.partition("=")[2] for name in self.location.matches(f"{self.key}=*")
        ]

    def read(self, keys: Iterable[object]) -> DataFrame:
        """Read the logged rows for the given keys, including the ``batch`` column."""
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        reader = self.location.spark.read.schema(
            StructType(list(schema)).add("batch", "long")
        )
        partition_paths = [f"{self.location}/{self.key}={key}" for key in keys]
        return reader.option("basePath", self.location.uri).parquet(*partition_paths)


class ChangeLog:
    """Merge-on-read table with one current row per key, stored as the rows changed by each batch.

    Compaction is size-tiered: the latest committed batches are merged once ``fan_in`` of them have a similar size. A
    large batch is skipped until later ones catch up in size, so a row is rewritten only a logarithmic number of times.
    """

    def __init__(self, location: Location, keys: Sequence[str], fan_in: int = 8):
        self.keys, self.fan_in = keys, fan_in
        self.table = ParquetTable(location, "batch", keys)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the changed rows of a batch and return them as read back from storage."""
        self._compact(before_batch=batch_id)
        self.table.replace_partitions(
            df.withColumn("batch", lit(batch_id).cast("bigint")), [batch_id]
        )
        return self.table.read([batch_id]).drop("batch")

    def history(self) -> DataFrame:
        return self.table.read()

    def current(self) -> DataFrame:
        return self._latest(self.history()).drop("batch")

    def _latest(self, df: DataFrame) -> DataFrame:
        return first_n_per_group(df, self.keys, [desc("batch")], 1).drop("place")

    def _compact(self, before_batch: int) -> None:
        self.table.complete_change()
        batch_ids = (
            int(name.partition("=")[2])
            for name in self.table.location.matches("batch=*")
        )
        committed = sorted((b for b in batch_ids if b < before_batch), reverse=True)
        to_merge = []
        total_bytes = 0
        for batch_id in committed if len(committed) >= self.fan_in else ():
            batch_bytes = get_input_size_bytes(self.table.read([batch_id]))
            if to_merge and batch_bytes > 2 * total_bytes:
                break
            to_merge = [*to_merge, batch_id]
            total_bytes = total_bytes + batch_bytes
        if len(to_merge) >= self.fan_in:
            compacted = self._latest(self.table.read(to_merge)).withColumn(
                "batch", lit(to_merge[0]).cast("bigint")
            )
            self.table.replace_partitions(compacted, to_merge)


def get_received_lines(files: DataFrame, log_df: DataFrame) -> FileDrop:
    """Return the given files with all lines received so far, since validating a file requires all of its lines.

    The file ID range filter lets Parquet skip the parts of the log that contain only other files.
    """
    min_id, max_id = files.agg(F.min("file_id"), F.max("file_id")).first()
    lines = log_df.filter(col("file_id").between(min_id, max_id)).select(
        "line_id", "file_id", "line_text"
    )
    return FileDrop(files, repartition_if_needed(lines, "line_id"))
