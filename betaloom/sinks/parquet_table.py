"""An unversioned Parquet table owned and maintained by a single job."""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from betaloom.errors import MissingTableError
from betaloom.filesystem import Location, UniqueFolder
from betaloom.runtime import get_input_size_bytes
from betaloom.sinks.publishing import publish

SMALL_TABLE_BYTES = 16 * 1024 * 1024

SCHEMA_FILE = "_schema.json"
_PENDING_FILE = "_pending.json"


@dataclass(frozen=True)
class ParquetTable:
    """A single-writer table of Snappy-compressed Parquet files. Partitions, if any, are sorted by ``sort_by``.

    The schema is saved alongside the data after each write. It serves as a success marker and keeps an empty table
    readable. ``made_by`` names the job to run if the table is missing. Set ``clustered`` to skip the shuffle when each
    partition's rows are already colocated in a few tasks.
    """

    location: Location
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    made_by: str = ""
    clustered: bool = False

    def exists(self) -> bool:
        return bool(
            (self.location / SCHEMA_FILE).read_text()
            or self._replacement_note.read_text()
        )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        if (
            self.location / _PENDING_FILE
        ).read_text() or self._replacement_note.read_text():
            raise MissingTableError(
                f"A change of {self.location} has not ended; run its job again"
            )
        if not (schema_json := (self.location / SCHEMA_FILE).read_text()):
            hint = f"; run {self.made_by} first" if self.made_by else ""
            raise MissingTableError(
                f"There is no complete table at {self.location}{hint}"
            )
        reader = self.location.spark.read.schema(
            StructType.fromJson(json.loads(schema_json))
        )
        if partitions is None:
            return reader.parquet(self.location.uri)
        folders = [self.location / name for name in self._folder_names(partitions)]
        return reader.option("basePath", self.location.uri).parquet(
            *(path.uri for path in folders if path.exists())
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table. Existing data stays in place until the new data is fully staged and marked pending."""
        self._complete_replacement()
        if self.location.exists():
            self._write(df, staging := UniqueFolder(self.location.parent, "_staging"))
            self._replacement_note.write_text(staging.name)
            self._complete_replacement()
        else:
            self._write(df, self.location)

    def stored(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(df)
        return self.read()

    def prepare(self, build_initial_df: Callable[[], DataFrame]) -> None:
        """Make the table readable: complete any interrupted write, and create the table if it is missing."""
        self.complete_change()
        if not self.exists():
            self.replace(build_initial_df())

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[object] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, and remove any of ``partitions`` that are absent from it.

        ``df`` may be derived from this table. The data is staged and recorded in a manifest before any partition is
        modified, so the next write can complete this one if it is interrupted.
        """
        self.complete_change()
        if not self.exists():
            self.replace(df)
            return
        staging = UniqueFolder(self.location, "_staging")
        self._write(df, staging)
        to_remove = sorted(
            self._folder_names(partitions).difference(staging.matches("*"))
        )
        (self.location / _PENDING_FILE).write_text(
            json.dumps({"staging": staging.name, "withdrawn": to_remove})
        )
        self.complete_change()
        staging.delete()

    def upsert(
        self, df: DataFrame, keys: DataFrame, partitions: Sequence[object]
    ) -> None:
        """Replace the existing rows that match ``keys`` with ``df``. Both must fall within the given partitions."""
        self.complete_change()
        if self.exists():
            df = df.unionByName(
                self.read(partitions).join(keys, keys.columns, "left_anti")
            )
        self.replace_partitions(df, partitions)

    def complete_change(self) -> None:
        """Publish any pending staged data. Idempotent, so it is safe to retry after an interruption."""
        self._complete_replacement()
        if manifest_json := (self.location / _PENDING_FILE).read_text():
            manifest = json.loads(manifest_json)
            staging = self.location / manifest["staging"]
            staged_partitions = staging.matches(f"{self.partition_by}=*")
            publish(
                self.location,
                {name: staging / name for name in staged_partitions},
                manifest["withdrawn"],
            )
            publish(
                self.location,
                {name: staging / name for name in staging.matches(SCHEMA_FILE)},
            )
            (self.location / _PENDING_FILE).write_text("")

    @property
    def _replacement_note(self) -> Location:
        return self.location.parent / f"_pending_{self.location.name}"

    def _complete_replacement(self) -> None:
        if staging_name := self._replacement_note.read_text():
            if (staging := self.location.parent / staging_name).exists():
                publish(self.location.parent, {self.location.name: staging})
            self._replacement_note.write_text("")

    def _folder_names(self, partitions: Iterable[object]) -> set[str]:
        return {f"{self.partition_by}={value}" for value in partitions}

    def _write(self, df: DataFrame, folder: Location) -> None:
        if self.partition_by:
            write_partitioned(
                df, folder, self.partition_by, self.sort_by, self.clustered
            )
        else:
            df.write.parquet(folder.uri, compression="snappy")
        (folder / SCHEMA_FILE).write_text(df.schema.json())


def write_partitioned(
    df: DataFrame,
    folder: Location,
    partition_by: str,
    sort_by: Sequence[str] = (),
    clustered: bool = False,
) -> None:
    """Write partitioned, sorted Parquet files to a new folder. Skip the shuffle if ``df`` is already ``clustered``."""
    # Rebalancing writes one file per small partition and splits large ones across tasks. For a small table, though, it
    # would leave a single task to write every file, and creating a file is slow regardless of its row count.
    if not clustered and get_input_size_bytes(df) < SMALL_TABLE_BYTES:
        df = df.repartition(folder.spark.sparkContext.defaultParallelism, partition_by)
    elif not clustered:
        df = df.hint("rebalance", partition_by)
    df.sortWithinPartitions(partition_by, *sort_by).write.parquet(
        folder.uri, None, partition_by, "snappy"
    )
