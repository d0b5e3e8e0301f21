"""Build the beta panel from normalised snapshot files and deduplicate it by key."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
)

from betaloom.factors import STANDARD_FACTORS, sort_distinct_factors
from betaloom.functions.csv_text import (
    get_field,
    is_factor_name,
    parse_decimal,
    find_position,
    split_record,
)
from betaloom.functions.file_names import parse_file_date
from betaloom.functions.numbers import nullify_non_finite
from betaloom.operators.audit import LEADING_COLUMNS, check_readable
from betaloom.operators.vectors import factor_names_literal
from betaloom.runtime import BETA_NO_DICTIONARY_OPTIONS, materialize
from betaloom.sources.drop import (
    NEW_TRANSFORMED,
    TRANSFORMED,
    FileDrop,
    unreadable_status,
)

PANEL_FOLDERS = (TRANSFORMED, NEW_TRANSFORMED)

# Snapshot files are named <SNAPSHOT_PREFIX>M_D_YYYY.csv.
SNAPSHOT_PREFIX = "master_factor_betas_"

PANEL_COLUMNS = [
    "line_id",
    "origin",
    "symbol",
    "company_name",
    "snapshot_date",
    "betas",
]


def check_snapshot_files(drop: FileDrop) -> DataFrame:
    """Validate the panel's input files and return each with its ``snapshot_date`` and ``status``.

    The status is the first match among bad_name, cannot_open, bad_encoding, unreadable and loaded.
    """
    return _with_file_status(check_readable(drop, drop.csv_files(*PANEL_FOLDERS)))


def check_normalized_files(files: DataFrame) -> DataFrame:
    """Add ``snapshot_date`` and ``status`` to normalised files, which are readable and already have a ``row_count``."""
    null_errors = dict.fromkeys(["read_fault", "reason"], expr("string(NULL)"))
    return _with_file_status(
        files.withColumns({"header": split_record(col("header_text"))} | null_errors)
    )


def _with_file_status(files: DataFrame) -> DataFrame:
    dated_files = files.withColumn(
        "snapshot_date", parse_file_date(col("file_name"), lit(SNAPSHOT_PREFIX))
    )
    status = when(isnull("snapshot_date"), "bad_name").when(
        isnotnull("reason"), unreadable_status()
    )
    return dated_files.withColumn("status", status.otherwise("loaded"))


def _factor_names() -> Column:
    return array_distinct(F.filter("header", is_factor_name))


def build_ingest_report(checked_files: DataFrame) -> DataFrame:
    """Report the number of rows and factors that each input file contributes to the panel."""
    is_loaded = col("status") == "loaded"
    return checked_files.select(
        "folder",
        "file_name",
        "snapshot_date",
        "status",
        when(is_loaded, col("row_count")).otherwise(0).alias("row_count"),
        when(is_loaded, size(_factor_names())).otherwise(0).alias("factor_count"),
    )


def collect_panel_factors(
    checked_files: DataFrame, existing_factors: Sequence[str] = ()
) -> list[str]:
    """Return the union of ``existing_factors`` and the factors in the loaded files' headers, in numeric order."""
    names = (
        checked_files.filter("status = 'loaded'")
        .select(explode(_factor_names()).alias("name"))
        .distinct()
    )
    return sort_distinct_factors(
        [*existing_factors, *(row.name for row in names.collect())]
    )


def find_new_factors(
    checked_files: DataFrame, existing_factors: Sequence[str]
) -> DataFrame:
    """Return one row per loaded file and ``factor`` that is not in ``existing_factors``."""
    new_factor = explode(
        array_except(_factor_names(), factor_names_literal(existing_factors))
    ).alias("factor")
    return checked_files.filter("status = 'loaded'").select(
        new_factor, "folder", "file_name", "snapshot_date"
    )


def panel_rows(
    drop: FileDrop, checked_files: DataFrame, factors: Sequence[str] = STANDARD_FACTORS
) -> DataFrame:
    """Parse the loaded files into panel rows, resolving columns by each file's header. Betas are 32-bit floats."""
    return _to_panel_rows(
        drop.records(_select_loaded_files(checked_files, factors)), _parse_number_at
    )


def build_normalized_panel_rows(
    lines: DataFrame, checked_files: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Build panel rows from normalised lines, whose value columns are already parsed into ``betas``."""

    def get_value_at(position: Column) -> Column:
        normalized_value = get("values", position - LEADING_COLUMNS - 1)
        return when(position > LEADING_COLUMNS, normalized_value).otherwise(
            _parse_number_at(position)
        )

    fields = split_record(col("leading_text")).alias("fields")
    records = lines.select("file_id", "line_id", fields, col("betas").alias("values"))
    return _to_panel_rows(
        records.join(_select_loaded_files(checked_files, factors), "file_id"),
        get_value_at,
    )


def _parse_number_at(position: Column) -> Column:
    return parse_decimal(try_element_at("fields", position))


def _select_loaded_files(checked_files: DataFrame, factors: Sequence[str]) -> DataFrame:
    header = col("header")
    return checked_files.filter("status = 'loaded'").select(
        "file_id",
        "landed_at",
        "snapshot_date",
        when(col("folder") == TRANSFORMED, "existing").otherwise("new").alias("origin"),
        find_position(header, "Symbol").alias("symbol_at"),
        find_position(header, "Company Name").alias("company_at"),
        transform(
            factor_names_literal(factors), lambda name: find_position(header, name)
        ).alias("factors_at"),
    )


def _to_panel_rows(
    records: DataFrame, get_value_at: Callable[[Column], Column]
) -> DataFrame:
    columns = {
        "symbol": get_field(col("fields"), col("symbol_at")),
        "company_name": get_field(col("fields"), col("company_at")),
        "betas": transform(
            "factors_at", lambda position: get_value_at(position).cast("float")
        ),
    }
    rows = records.withColumns(columns).withColumn(
        "betas", nullify_non_finite(col("betas"))
    )
    return rows.select("file_id", "landed_at", *PANEL_COLUMNS)


def read_delivered_rows(drop: FileDrop) -> DataFrame:
    """Read and materialize the panel rows of all valid files."""
    drop = drop.within(*PANEL_FOLDERS)
    return materialize(
        panel_rows(drop, materialize(check_snapshot_files(drop))),
        options=BETA_NO_DICTIONARY_OPTIONS,
    )


def get_latest_rows(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key, with the key's row count as ``observations``. Null symbols are excluded.

    Rows are ranked by latest snapshot date, then latest load time. Ties are broken by betas and then company name,
    nulls last, so the result is independent of input order. Uses a single aggregation, so it also supports streaming.
    """
    sort_key = struct(
        (-unix_date("snapshot_date")).alias("age"),
        expr("TIMESTAMP_NTZ '1970-01-01' - loaded_at").alias("load_age"),
        # Array comparison sorts nulls first and NaN last, so replace nulls with NaN.
        transform(
            "betas", lambda beta: coalesce(beta, lit(math.nan).cast("float"))
        ).alias("betas"),
        col("company_name").isNull().alias("unnamed"),
        "company_name",
        "snapshot_date",
    )
    return (
        panel.filter("symbol IS NOT NULL")
        .groupBy(*keys)
        .agg(F.min(sort_key).alias("newest"), count("*").alias("observations"))
        .select(
            "symbol",
            "snapshot_date" if "snapshot_date" in keys else "newest.snapshot_date",
            "newest.company_name",
            "observations",
            nullify_non_finite(col("newest.betas")).alias("betas"),
        )
    )


def deduplicate_panel(panel: DataFrame) -> DataFrame:
    """Keep the latest row per symbol and date. Most keys are unique, and their rows skip sorting and comparison."""
    keys = ["symbol", "snapshot_date"]
    columns = ["symbol", "snapshot_date", "company_name", "betas"]
    valid_rows = panel.filter("symbol IS NOT NULL")
    duplicate_keys = materialize(valid_rows.groupBy(*keys).count().filter("count > 1"))
    latest_rows = get_latest_rows(
        valid_rows.join(duplicate_keys, keys, "left_semi"), keys
    )
    return (
        valid_rows.join(duplicate_keys, keys, "left_anti")
        .select(*columns)
        .union(latest_rows.select(*columns))
    )
