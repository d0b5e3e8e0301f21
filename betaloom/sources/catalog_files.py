"""Built-in index definitions and the JSON catalog files that extend or override them.

A catalog file looks like this; only ``name`` and ``holdings_folder`` are required::

    {"indices": {"SMALL50": {"name": "SMALL50", "display_name": "Small Fifty", "holdings_folder": "small50"}}}
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, posexplode_outer, when

from betaloom.filesystem import Location
from betaloom.runtime import create_local_df
from betaloom.sources.tables import SCHEMAS

# Indices available without any configuration, mapped to their display names.
BUILT_IN_INDICES = {"SP500": "S&P 500", "NASDAQ": "NASDAQ", "DOW": "Dow Jones"}

# Default name templates for an index's input and outputs.
DEFAULT_NAME_TEMPLATES = {
    "holdings_folder": "{}_holdings",
    "holdings_file_pattern": "{}_Holdings_*.csv",
    "holdings_consolidated_file": "{}_holdings_consolidated.parquet",
    "weighted_betas_file": "{}_weekly_factor_betas.parquet",
    "csv_export_file": "{}_weekly_factor_betas.csv",
}

# IDs of entries from JSON files start here, so they sort after all stored entries.
_FIRST_ENTRY_ID = 1 << 62
_ENTRIES_PER_FILE = 1 << 32


def get_built_in_entries(spark: SparkSession) -> DataFrame:
    """Return the built-in indices with the ``index_configs`` schema."""
    entries = [
        (
            entry_id,
            None,
            name,
            display_name,
            *(template.format(name) for template in DEFAULT_NAME_TEMPLATES.values()),
        )
        for entry_id, (name, display_name) in enumerate(
            BUILT_IN_INDICES.items(), start=1
        )
    ]
    return create_local_df(spark, entries, SCHEMAS["index_configs"])


def append_config_file_entries(
    entries: DataFrame, config_files: Sequence[str]
) -> DataFrame:
    """Append the entries from each JSON file, in order, to the catalog entries.

    A missing or malformed file produces one empty entry flagged as ``unparsable``, so it is dropped and reported
    like a file with an invalid entry.
    """
    if not config_files:
        return entries
    spark = entries.sparkSession
    file_rows = [
        (
            _FIRST_ENTRY_ID + file_number * _ENTRIES_PER_FILE,
            str(path),
            Location(spark, path).read_text(),
        )
        for file_number, path in enumerate(config_files)
    ]
    fields = ", ".join(
        f"{field}: string"
        for field in ("name", "display_name", *DEFAULT_NAME_TEMPLATES)
    )
    schema = f"indices map<string, struct<{fields}>>, corrupt string"
    custom_entries = (
        create_local_df(
            spark, file_rows, "first_id bigint, config_file string, text string"
        )
        .withColumn(
            "parsed",
            from_json("text", schema, {"columnNameOfCorruptRecord": "corrupt"}),
        )
        .withColumn(
            "unparsable", col("parsed").isNull() | col("parsed.corrupt").isNotNull()
        )
        .select("*", posexplode_outer(when(~col("unparsable"), col("parsed.indices"))))
        .filter("unparsable OR pos IS NOT NULL")
        .selectExpr(
            "first_id + coalesce(pos, 0) AS entry_id",
            "config_file",
            "if(value.name != '', key, NULL) AS index_name",
            "value.display_name",
            *(f"value.{field}" for field in DEFAULT_NAME_TEMPLATES),
            "unparsable",
        )
    )
    return entries.unionByName(custom_entries, allowMissingColumns=True)
