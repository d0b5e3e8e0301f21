"""Index catalog resolution and per-index input availability checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    size,
    split,
    when,
)

from betaloom.errors import UnknownIndexError
from betaloom.functions.file_names import is_safe_path
from betaloom.operators.matching import with_match_flag
from betaloom.operators.ranking import first_n_per_group
from betaloom.runtime import add_stage_boundary, create_local_df


def _is_invalid() -> Column:
    return expr("coalesce(index_name, '') = '' OR coalesce(holdings_folder, '') = ''")


def dropped_config_files(entries: DataFrame) -> DataFrame:
    """Return the config files that are skipped entirely, with the reason for each."""
    unparsable = (
        bool_or("unparsable") if "unparsable" in entries.columns else lit(False)
    )
    return (
        entries.filter(_is_invalid() & col("config_file").isNotNull())
        .groupBy("config_file")
        .agg(
            when(unparsable, "does_not_parse")
            .otherwise("invalid_entry")
            .alias("reason")
        )
    )


def resolve_catalog(entries: DataFrame) -> DataFrame:
    """Deduplicate the catalog entries to one definition per index and derive its paths.

    Custom entries take precedence over built-in ones, then later entries over earlier ones.
    """
    valid_entries = (
        entries.filter(~_is_invalid())
        .join(
            entries.filter(_is_invalid()).select("config_file"),
            "config_file",
            "left_anti",
        )
        .withColumn("is_custom", col("config_file").isNotNull())
    )
    return first_n_per_group(
        valid_entries, ["index_name"], [desc("is_custom"), desc("entry_id")], 1
    ).selectExpr(
        "index_name",
        "entry_id",
        "is_custom",
        "display_name",
        "holdings_folder",
        "csv_export_file",
        "'raw_data/' || holdings_folder AS holdings_path",
        "'data_warehouse/' || holdings_consolidated_file AS holdings_table_path",
        "'data_marts/' || weighted_betas_file AS series_path",
        "'data_marts/' || csv_export_file AS export_path",
    )


def select_indices(catalog: DataFrame, index_names: Sequence[str]) -> DataFrame:
    """Filter the catalog to the given indices, raising ``UnknownIndexError`` if any is missing."""
    requested = create_local_df(
        catalog.sparkSession, [(name,) for name in index_names], "index_name string"
    )
    if (
        unknown := requested.join(catalog, "index_name", "left_anti")
        .orderBy("index_name")
        .take(10)
    ):
        raise UnknownIndexError(
            f"Not in the catalog: {', '.join(repr(row.index_name) for row in unknown)}"
        )
    return catalog.join(requested, "index_name", "left_semi")


def with_path_error(
    outputs: DataFrame, path_col: str, owner_col: str = "index_name"
) -> DataFrame:
    """Validate output paths and add a ``path_fault`` column: no_path, bad_path, shared_path, or null if valid.

    A path is shared if it equals or is nested under another owner's safe path.
    """
    safe_paths = outputs.filter(is_safe_path(col(path_col))).select(owner_col, path_col)
    path_owners = safe_paths.groupBy(col(path_col).alias("claimed")).agg(
        F.min(owner_col).alias("first_claimant"),
        F.max(owner_col).alias("last_claimant"),
    )
    path_prefixes = expr(
        f"transform(split({path_col}, '/'), (name, i) -> substring_index({path_col}, '/', i + 1))"
    )
    conflicts = (
        safe_paths.withColumn("claimed", explode(path_prefixes))
        .join(add_stage_boundary(path_owners), "claimed")
        .filter(f"first_claimant != {owner_col} OR last_claimant != {owner_col}")
        .select(owner_col, path_col, lit("shared_path").alias("path_fault"))
        .distinct()
    )
    validation_error = when(isnull(path_col), "no_path").when(
        ~is_safe_path(col(path_col)), "bad_path"
    )
    flagged_outputs = outputs.join(conflicts, [owner_col, path_col], "left")
    return flagged_outputs.withColumn(
        "path_fault", coalesce(validation_error, "path_fault")
    )


def get_delivery_status(catalog: DataFrame, holdings_files: DataFrame) -> DataFrame:
    """Return the delivery status of each index's holdings folder.

    ``has_folder`` is true if it contains anything at any depth, and ``has_files`` if it directly contains a CSV file.
    """
    depth = explode(sequence(lit(1), size(split("folder", "/"))))
    folders_and_parents = (
        holdings_files.withColumn("depth", depth)
        .groupBy(expr("substring_index(folder, '/', depth) AS holdings_folder"))
        .agg(
            expr(
                "bool_or(depth = size(split(folder, '/')) AND endswith(file_name, '.csv')) AS has_files"
            )
        )
    )
    return catalog.join(
        add_stage_boundary(folders_and_parents), "holdings_folder", "left"
    ).selectExpr(
        "index_name",
        "has_files IS NOT NULL AS has_folder",
        "has_files IS TRUE AS has_files",
    )


def check_availability(
    catalog: DataFrame,
    holdings_files: DataFrame,
    has_betas: bool,
    holdings: DataFrame,
    series: DataFrame,
) -> DataFrame:
    """Report which inputs and outputs exist for each index, and whether its series can be computed."""
    status = get_delivery_status(catalog, holdings_files).withColumn(
        "has_betas", lit(has_betas)
    )
    status = with_match_flag(status, "has_holdings", "index_name", holdings)
    status = with_match_flag(status, "has_series", "index_name", series)
    return status.withColumn(
        "ready", expr("has_folder AND has_files AND has_betas AND has_holdings")
    )


def get_index_status(progress: DataFrame, has_betas: bool) -> DataFrame:
    """Return the status of each index: its first failed check, or ``ok``.

    ``progress`` is the delivery status plus the ``holdings_rows`` and ``series_dates`` counts, with null for zero.
    """
    status = (
        when(~col("has_folder"), "no_folder")
        .when(~col("has_files"), "no_files")
        .when(lit(not has_betas), "no_panel")
        .when(col("holdings_rows").isNull(), "no_holdings")
        .when(col("series_dates").isNull(), "no_match")
        .otherwise("ok")
    )
    return progress.select(
        "index_name", status.alias("status"), "holdings_rows", "series_dates"
    ).fillna(0)
