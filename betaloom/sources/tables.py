"""The input tables, stored in a single folder as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from betaloom.errors import MissingTableError
from betaloom.factors import STANDARD_FACTORS
from betaloom.filesystem import Location
from betaloom.operators.vectors import pack_betas
from betaloom.runtime import repartition_if_needed
from betaloom.sources.drop import Deliveries, FileDrop

FILES_SCHEMA = "file_id bigint, folder string, file_name string, header_text string, landed_at timestamp_ntz"
LINES_SCHEMA = "line_id bigint, file_id bigint, line_text string"

SCHEMAS = {
    "snapshot_files": FILES_SCHEMA,
    "snapshot_lines": LINES_SCHEMA,
    "holdings_files": FILES_SCHEMA,
    "holdings_lines": LINES_SCHEMA,
    "beta_history": "symbol string, company_name string, snapshot_date date, "
    + "".join(f"f{factor} float, " for factor in STANDARD_FACTORS)
    + "loaded_at timestamp_ntz",
    "holdings_history": "index_name string, symbol string, weight double, snapshot_date date, loaded_at timestamp_ntz",
    "index_configs": "entry_id bigint, config_file string, index_name string, display_name string, "
    "holdings_folder string, holdings_file_pattern string, holdings_consolidated_file string, "
    "weighted_betas_file string, csv_export_file string",
    "report_requests": "request_id bigint, index_name string, ticker string, factors array<int>, "
    "start_date date, end_date date",
}


class InputTables:
    """Reads the input tables with their declared schemas. A table is one Parquet file or a folder of them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Location(spark, data_dir)

    def location(self, name: str) -> Location:
        table_path = self.folder / f"{name}.parquet"
        if not table_path.exists():
            raise MissingTableError(
                f"The table {name} is not at {table_path}; load it before running this job"
            )
        return table_path

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name).uri)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source needs a folder or a glob, so pass a single-file table as a glob matching only that file.
        table_path = self.location(name)
        return reader.parquet(
            table_path.uri
            if table_path.is_folder()
            else f"{self.folder}/{{{name}.parquet}}"
        )

    def panel(self) -> DataFrame:
        """Read the stored betas as one vector per row, with nulls for missing betas."""
        return pack_betas(self.read("beta_history"))

    def spread_panel(self) -> DataFrame:
        """Read the panel with a ``row_id``, repartitioning it if needed for per-cell processing.

        The ID distinguishes exact duplicates and is deterministic across task retries.
        """
        row_id = xxhash64("_metadata.file_path", "_metadata.row_index")
        # Shuffling a cell costs about as much as processing it, so repartition only if most cores would be idle.
        return repartition_if_needed(
            pack_betas(self.read("beta_history").withColumn("row_id", row_id)),
            "row_id",
            min_busy_share=0.2,
        )

    def holdings(self) -> DataFrame:
        return self.read("holdings_history")

    def catalog_entries(self) -> DataFrame:
        return self.read("index_configs")

    def requests(self) -> DataFrame:
        return self.read("report_requests")

    def snapshot_drop(self) -> FileDrop:
        return FileDrop(
            self.read("snapshot_files"),
            repartition_if_needed(self.read("snapshot_lines"), "line_id"),
        )

    def holdings_drop(self) -> FileDrop:
        return FileDrop(
            self.read("holdings_files"),
            repartition_if_needed(self.read("holdings_lines"), "line_id"),
        )

    def deliveries(self) -> Deliveries:
        return Deliveries(
            self.snapshot_drop(), self.holdings_drop(), self.catalog_entries()
        )
