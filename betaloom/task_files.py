"""Executor-side file access, for outputs whose count grows with the data or whose names Spark treats as hidden.

Tasks access storage through PyArrow, which supports shared local directories, HDFS, S3, GCS and Azure.
"""

import os
import posixpath
import shutil
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lpad, spark_partition_id

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

_COPY_BUFFER_BYTES = 8 << 20
_WRITE_BUFFER_BYTES = 64 << 10


class TaskFolder:
    """A directory identified by a fully qualified URI. All names are paths relative to it."""

    def __init__(self, uri: str):
        self.uri = uri

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        scheme, _, path = self.uri.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), f"/{path.lstrip('/')}"
        return fs.FileSystem.from_uri(
            f"{_SCHEME_ALIASES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
        )

    @property
    def _system(self) -> fs.FileSystem:
        return self._opened[0]

    def _path(self, name: str) -> str:
        return f"{self._opened[1]}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.get_file_info(self._path(name)).type != fs.FileType.NotFound

    def entries(self, name: str) -> list[fs.FileInfo]:
        """List a directory non-recursively. Return an empty list if there is no such directory."""
        if self._system.get_file_info(self._path(name)).type != fs.FileType.Directory:
            return []
        return self._system.get_file_info(
            fs.FileSelector(self._path(name), allow_not_found=True)
        )

    def parts(self, name: str) -> list[str]:
        """List a directory's part files sorted by name, or return ``[name]`` if it is a file."""
        if self._system.get_file_info(self._path(name)).is_file:
            return [name]
        return list(self.part_sizes(name))

    def part_sizes(self, name: str) -> dict[str, int]:
        infos = self._system.get_file_info(fs.FileSelector(self._path(name)))
        return dict(
            sorted(
                (f"{name}/{info.base_name}", info.size)
                for info in infos
                if info.base_name[:5] == "part-"
            )
        )

    def open(self, name: str) -> pa.NativeFile:
        return self._system.open_input_file(self._path(name))

    def make_folder(self, name: str) -> None:
        self._system.create_dir(self._path(name))

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so failed or retried task attempts are safe."""
        temp_path = self._path(
            posixpath.join(posixpath.dirname(name), f".unfinished-{uuid4().hex}")
        )
        with self._system.open_output_stream(
            temp_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
        ) as stream:
            yield stream
        self._system.move(temp_path, self._path(name))

    @property
    def writes_anywhere(self) -> bool:
        """Whether tasks can write separate byte ranges of one file. HDFS and object stores only write sequentially."""
        return self.uri.startswith("file:")

    def copy_into(self, name: str, offset: int, parts: Sequence[str]) -> None:
        """Concatenate ``parts`` into a file starting at ``offset``, which must be 0 unless ``writes_anywhere``."""
        if self.writes_anywhere:
            target = os.fdopen(
                os.open(self._path(name), os.O_WRONLY | os.O_CREAT, 0o666), "wb"
            )
            target.seek(offset)
        else:
            target = self._system.open_output_stream(self._path(name), compression=None)
        with target:
            for part in parts:
                with self.open(part) as source:
                    shutil.copyfileobj(source, target, _COPY_BUFFER_BYTES)

    def touch(self, name: str) -> None:
        self._system.open_output_stream(self._path(name)).close()

    def move(self, name: str, target: str) -> None:
        self._system.create_dir(posixpath.dirname(self._path(target)))
        if self._system.type_name in ("local", "hdfs"):
            self._system.move(self._path(name), self._path(target))
        else:
            # Object stores cannot rename directories, so move each file individually.
            for part in self.parts(name):
                self._system.move(
                    self._path(part), self._path(target + part.removeprefix(name))
                )


def padded_partition_id() -> Column:
    """Return the Spark partition ID as a zero-padded string that sorts in numeric order."""
    return lpad(spark_partition_id().cast("string"), 7, "0")


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by key, yielding each key value and an iterator of batches with the other columns."""

    def iter_slices() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch[key])
            payload = batch.drop_columns(key)
            for value, (start, end) in zip(
                runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
            ):
                yield value, payload.slice(start, end - start)

    for value, group in groupby(iter_slices(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def explode_file_parts(df: DataFrame, path_col: str, folder: TaskFolder) -> DataFrame:
    """Return one row per ``part`` file of the path in ``path_col``, repartitioned to spread the files across tasks."""

    def list_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = pa.array(
                map(folder.parts, batch[path_col].to_pylist()), pa.list_(pa.string())
            )
            yield batch.append_column("part", parts)

    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    parts_df = df.mapInArrow(list_parts, f"{df.schema.toDDL()}, part array<string>")
    return parts_df.withColumn("part", explode("part")).repartition(
        num_partitions, "part"
    )
