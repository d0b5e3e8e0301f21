"""Write large numbers of small Parquet files directly from executor tasks.

Spark's writer takes milliseconds to create each file, and the driver then has to list and move them all.
"""

import posixpath
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from betaloom.filesystem import Location
from betaloom.runtime import get_shuffle_partition_count
from betaloom.task_files import TaskFolder, group_consecutive_rows

_BATCH_CELLS = 500_000
_READ_OPTIONS = {
    "buffer_size": 64 << 10,
    "pre_buffer": False,
    "coerce_int96_timestamp_unit": "us",
}


def _build_write_options(df: DataFrame) -> dict[str, object]:
    non_float_columns = [
        name for name, dtype in df.dtypes if dtype not in ("float", "double")
    ]
    return {
        "use_dictionary": non_float_columns,
        "write_statistics": non_float_columns,
        "store_schema": False,
    }


def write_parquet_files(df: DataFrame, root: Location, folder: str, part: str) -> None:
    """Write rows in order to the files named by the ``folder`` and ``part`` columns, which are dropped from the output.

    The rows of each file must be contiguous within one partition. A retried task overwrites its own files.
    """
    target_folder = TaskFolder(root.qualified())
    options = _build_write_options(df)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, file_batches in group_consecutive_rows(batches, "_file"):
            first_batch = next(file_batches)
            target_folder.make_folder(posixpath.dirname(path))
            with target_folder.create(path) as stream, pq.ParquetWriter(
                stream, first_batch.schema, **options
            ) as writer:
                for batch in chain([first_batch], file_batches):
                    writer.write_batch(batch)
        yield from ()

    output_df = df.withColumn(
        "_file", concat(folder, lit("/part-"), part, lit(".snappy.parquet"))
    ).drop(folder, part)
    output_df.mapInArrow(write_partition, "file string").write.mode("overwrite").format(
        "noop"
    ).save()


def cut_parquet_files(
    source: Location, schema: StructType, key: str, root: Location, folder: Column
) -> None:
    """Split a table by key into folders under ``root``, preserving row order. ``folder`` is an expression on the key.

    ``source`` must be a Spark-written table in which each key's rows are contiguous within a file. Spark reads only
    the keys, to find the row ranges and name the output files. A retried task overwrites its own files.
    """
    source_folder = TaskFolder(source.qualified())
    target_folder = TaskFolder(root.qualified())
    source_df = source.spark.read.schema(schema).parquet(source.uri)
    arrow_schema = to_arrow_schema(source_df.schema)
    options = _build_write_options(source_df)

    def read_batches(file_name: str) -> Iterator[pa.RecordBatch]:
        with source_folder.open(file_name) as stream:
            parquet_file = pq.ParquetFile(stream, **_READ_OPTIONS)
            for batch in parquet_file.iter_batches(
                max(_BATCH_CELLS // len(arrow_schema), 1), use_threads=False
            ):
                yield batch.cast(arrow_schema)

    def split_files(
        range_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file_name, file_ranges in group_consecutive_rows(range_batches, "source"):
            batches, buffer = read_batches(file_name), ()
            for row_range in (
                row for batch in file_ranges for row in batch.to_pylist()
            ):
                target_folder.make_folder(row_range["folder"])
                path = f"{row_range['folder']}/{file_name}"
                remaining_rows = row_range["rows"]
                with target_folder.create(path) as stream, pq.ParquetWriter(
                    stream, arrow_schema, **options
                ) as writer:
                    while remaining_rows:
                        buffer = buffer if len(buffer) else next(batches)
                        writer.write_batch(chunk := buffer.slice(0, remaining_rows))
                        buffer, remaining_rows = buffer.slice(
                            len(chunk)
                        ), remaining_rows - len(chunk)
        yield from ()

    row_ranges = (
        source_df.groupBy(col("_metadata.file_name").alias("source"), key)
        .agg(F.min("_metadata.row_index").alias("start"), count("*").alias("rows"))
        .select("source", "start", "rows", folder.alias("folder"))
        # Partitioning by part number distributes the files more evenly than hash partitioning.
        .repartitionById(
            get_shuffle_partition_count(source.spark),
            split("source", "-")[1].cast("int"),
        )
        .sortWithinPartitions("source", "start")
    )
    row_ranges.mapInArrow(split_files, "file string").write.mode("overwrite").format(
        "noop"
    ).save()
