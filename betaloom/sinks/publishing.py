"""Publish completed outputs over their previous versions using only renames.

Replaced outputs are never deleted. They are archived in a sibling ``_earlier_versions`` folder, which Spark's readers
skip, so a bad delivery can be rolled back. ``list_expired_versions`` finds the archives past a retention period.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame

from betaloom.filesystem import Location, UniqueFolder
from betaloom.runtime import materialize
from betaloom.sinks.versions import STAMP, new_name
from betaloom.task_files import TaskFolder

ARCHIVE_FOLDER = "_earlier_versions"


def _new_archive_path(folder: Location) -> Location:
    return folder / ARCHIVE_FOLDER / new_name()


def publish(
    folder: Location, outputs: Mapping[str, Location], to_remove: Iterable[str] = ()
) -> None:
    """Move a few files or folders into ``folder`` under the given names, and archive those in ``to_remove``."""
    archive = _new_archive_path(folder)
    for name in {*outputs, *to_remove}:
        target = folder / name
        if target.exists():
            archive.make_folder()
            target.move_to(archive / name)
        if name in outputs:
            outputs[name].move_to(target)


def publish_in_tasks(
    staging: Location, changes: DataFrame, tolerant: bool = False
) -> DataFrame:
    """Publish any number of outputs from a staging folder to its parent, using executor tasks.

    For each row of ``changes``, archive the existing output at ``name`` and move the ``staged`` file or folder, if
    any, into its place. A marker file in the staging folder records the archive step, which makes retries idempotent.
    If ``tolerant`` is set, return the ``name`` and ``error`` of each output that fails to publish instead of raising.
    """
    folder = TaskFolder(staging.parent.qualified())
    staging_name = staging.name
    archive = f"{ARCHIVE_FOLDER}/{_new_archive_path(staging.parent).name}"

    def publish_output(name: str, staged_path: str) -> None:
        if not folder.exists(marker := f"{staged_path}#retired"):
            # A concurrent run may archive the same output.
            with suppress(FileNotFoundError):
                if folder.exists(name):
                    folder.move(name, f"{archive}/{name}")
            folder.touch(marker)
        if folder.exists(staged_path):
            folder.move(staged_path, name)

    def publish_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for change in (row for batch in batches for row in batch.to_pylist()):
            try:
                publish_output(change["name"], f"{staging_name}/{change['staged']}")
            except OSError as error:
                if not tolerant:
                    raise
                yield pa.record_batch({"name": [change["name"]], "error": [str(error)]})

    partitioned_df = changes.select("name", "staged").repartition(
        staging.spark.sparkContext.defaultParallelism, "name"
    )
    return materialize(
        partitioned_df.mapInArrow(publish_batches, "name string, error string")
    )


def archive_outputs(
    folder: Location, outputs: DataFrame, tolerant: bool = False
) -> DataFrame:
    """Archive the entries of ``folder`` listed in the ``name`` column of ``outputs``."""
    staging = UniqueFolder(folder, "_staging")
    staging.make_folder()
    try:
        return publish_in_tasks(
            staging, outputs.selectExpr("name", "md5(name) AS staged"), tolerant
        )
    finally:
        staging.delete()


def list_expired_versions(root: Location, retention: timedelta) -> list[str]:
    """List the version folders under a storage root that were archived more than ``retention`` ago."""
    cutoff = (datetime.now(UTC) - retention).strftime(STAMP)
    parent_globs = ["", "*/", "tables/*/", "raw_data/*/", "streams/*/*/"]
    archive_paths = [
        path
        for parent in parent_globs
        for path in root.matches(f"{parent}{ARCHIVE_FOLDER}/*")
    ]
    return sorted(path for path in archive_paths if path.rpartition("/")[2] < cutoff)
