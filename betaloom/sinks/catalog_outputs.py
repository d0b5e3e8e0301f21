"""Reads and writes per-index Parquet outputs at the paths configured in the catalog."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import md5

from betaloom.filesystem import Location, UniqueFolder
from betaloom.sinks.parquet_files import write_parquet_files
from betaloom.sinks.publishing import publish_in_tasks
from betaloom.task_files import TaskFolder, padded_partition_id, explode_file_parts


def write_to_paths(
    df: DataFrame, outputs: DataFrame, root: Location, sort_by: Sequence[str]
) -> DataFrame:
    """Write the rows of each ``index_name`` in ``outputs`` as a Parquet folder at its ``path`` under ``root``.

    The paths must be safe and unique. An existing output is overwritten, or removed if its index has no rows. Returns
    each ``path`` that could not be written, with the ``error``.
    """
    staging = UniqueFolder(root, "_staging")
    staging.make_folder()
    try:
        keyed_df = df.join(
            outputs.select("index_name", md5("path").alias("key")), "index_name"
        ).drop("index_name")
        sorted_df = keyed_df.repartitionByRange("key", *sort_by).sortWithinPartitions(
            "key", *sort_by
        )
        write_parquet_files(
            sorted_df.withColumn("part", padded_partition_id()), staging, "key", "part"
        )
        staged_outputs = outputs.selectExpr("path AS name", "md5(path) AS staged")
        return publish_in_tasks(
            staging, staged_outputs, tolerant=True
        ).withColumnRenamed("name", "path")
    finally:
        staging.delete()


def read_from_paths(outputs: DataFrame, root: Location, schema: str) -> DataFrame:
    """Read the rows stored at each ``path``, adding that path and the source file's ``factor_count`` as columns."""
    folder = TaskFolder(root.qualified())

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            with folder.open(part["part"]) as file:
                for record_batch in pq.ParquetFile(file).iter_batches(
                    use_threads=False
                ):
                    factor_count = pa.scalar(
                        sum(map(str.isdigit, record_batch.schema.names)), pa.int32()
                    )
                    batch_with_count = record_batch.append_column(
                        "factor_count", pa.repeat(factor_count, len(record_batch))
                    )
                    yield batch_with_count.append_column(
                        "path", pa.repeat(part["path"], len(record_batch))
                    )

    parts = explode_file_parts(outputs.select("path"), "path", folder)
    return parts.mapInArrow(read_parts, f"{schema}, factor_count int, path string")
