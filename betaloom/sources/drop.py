"""A delivery of CSV files, represented as a DataFrame of files and a DataFrame of their lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, lit, size, when

from betaloom.functions.csv_text import has_open_quote, is_blank, split_record

# Beta snapshot folders: raw, previously normalised and newly normalised.
RAW, TRANSFORMED, NEW_TRANSFORMED = SNAPSHOT_FOLDERS = (
    "raw",
    "transformed",
    "new_transformed",
)

FILE_COLUMNS = ["file_id", "folder", "file_name", "header_text", "landed_at"]

MAX_FILTER_IDS = 1000


@dataclass(frozen=True)
class FileDrop:
    """Delivered files with one row per line, so a file of any size can be processed in parallel.

    ``files`` has file_id, folder, file_name, header_text and landed_at. ``lines`` has line_id, file_id and line_text,
    and excludes headers; line_id is unique and increases within a file. Lines with no match in ``files`` are ignored.
    Files read from folders also have a ``read_fault``, which is null if the file was opened and decoded successfully.
    """

    files: DataFrame
    lines: DataFrame

    @property
    def listing(self) -> DataFrame:
        """The ID, folder and name of each file, without reading file contents."""
        return self.files.select("file_id", "folder", "file_name")

    def without_lines(self) -> FileDrop:
        """Return a copy with the same file metadata and no lines."""
        return FileDrop(self.files, self.lines.limit(0))

    def within(self, *folders: str) -> FileDrop:
        """Filter to the files directly in ``folders``. If there are few, push their IDs down to the lines scan."""
        files = self.files.filter(col("folder").isin(*folders))
        file_ids = [
            row.file_id for row in files.select("file_id").take(MAX_FILTER_IDS + 1)
        ]
        if len(file_ids) > MAX_FILTER_IDS:
            return FileDrop(files, self.lines)
        return FileDrop(files, self.lines.filter(col("file_id").isin(file_ids)))

    def csv_files(self, *folders: str) -> DataFrame:
        """Return the ``*.csv`` files directly in ``folders`` (all folders by default), with a parsed ``header``."""
        read_fault_expr = (
            "read_fault"
            if "read_fault" in self.files.columns
            else "string(NULL) AS read_fault"
        )
        files = self.files.selectExpr(*FILE_COLUMNS, read_fault_expr).filter(
            col("file_name").endswith(".csv")
        )
        if folders:
            files = files.filter(col("folder").isin(*folders))
        return files.withColumn("header", split_record(col("header_text")))

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Return the non-blank lines of the given files, joined with their file metadata."""
        return self.lines.filter(~is_blank(col("line_text"))).join(files, "file_id")

    def records(self, files: DataFrame) -> DataFrame:
        """Return the non-blank lines of the given files, split into ``fields``."""
        return self.lines_of(files).withColumn("fields", split_record(col("line_text")))

    def checked_records(self, files: DataFrame) -> DataFrame:
        """Return records with the ``open_quote`` and ``too_wide`` error flags. Either makes the file unreadable."""
        return self.records(files).withColumns(
            {
                "open_quote": has_open_quote(col("line_text")),
                "too_wide": size("fields") > size("header"),
            }
        )

    def without(self, newer_files: DataFrame) -> FileDrop:
        """Exclude the files superseded by ``newer_files``, matching on folder and file name."""
        return FileDrop(
            self.files.join(newer_files, ["folder", "file_name"], "left_anti"),
            self.lines,
        )


@dataclass(frozen=True)
class Deliveries:
    """The inputs to a workflow run."""

    snapshots: FileDrop
    holdings: FileDrop
    catalog_entries: DataFrame


def aggregate_line_errors() -> list[Column]:
    """Return aggregate expressions that roll up the error flags from ``checked_records`` per group."""
    return [bool_or(flag).alias(flag) for flag in ("open_quote", "too_wide")]


def unreadable_reason() -> Column:
    """Return the read, header or line error that makes a file unreadable, or null if it is readable."""
    header = col("header_text")
    return (
        when(isnotnull("read_fault"), col("read_fault"))
        .when(is_blank(header), "blank_header")
        .when(has_open_quote(header) | col("open_quote"), "open_quote")
        .when(col("too_wide"), "too_many_fields")
    )


def unreadable_status() -> Column:
    """Return the status of an unreadable file: ``cannot_open``, ``bad_encoding`` or, if malformed, ``unreadable``."""
    return coalesce("read_fault", lit("unreadable"))
