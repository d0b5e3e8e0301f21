"""Validation and cleaning of holdings files, whose headers and weight formats vary by provider."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count_if,
    expr,
    inline,
    lit,
    replace,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from betaloom.functions.csv_text import get_field, parse_decimal, find_position
from betaloom.functions.file_names import parse_file_date
from betaloom.functions.numbers import finite
from betaloom.runtime import LINE_ID_NO_DICTIONARY_OPTIONS, materialize
from betaloom.sources.drop import (
    FileDrop,
    aggregate_line_errors,
    unreadable_reason,
    unreadable_status,
)

# Holdings files are named <index_name><HOLDINGS_INFIX>M_D_YYYY.csv.
HOLDINGS_INFIX = "_Holdings_"

# Case-insensitive keywords that identify the weight and symbol columns in a header.
WEIGHT_KEYWORDS = ("weight", "pct")
SYMBOL_KEYWORDS = ("symbol", "ticker")

# Standard names of the weight and symbol columns. Any other column with one of these names makes the header ambiguous.
STANDARD_COLUMN_NAMES = ("Weight", "Symbol")

HOLDINGS_COLUMNS = ["index_name", "line_id", "snapshot_date", "symbol", "weight"]
FILE_STATUS_COLUMNS = [
    "index_name",
    "file_id",
    "folder",
    "file_name",
    "snapshot_date",
    "status",
    "reason",
    "kept_rows",
]


def _find_column_by_keywords(keywords: tuple[str, ...]) -> Column:
    return find_position(
        transform("header", lambda name: name.rlike(f"(?i){'|'.join(keywords)}")), True
    )


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse each record's ``symbol`` and unscaled ``weight``, setting ``line_fault`` if the record is invalid."""
    line_error = (
        when(col("symbol").isNull(), "missing_symbol")
        .when(col("weight_text").isNull(), "missing_weight")
        .when(col("weight").isNull(), "bad_weight")
    )
    fields = struct(
        get_field(col("fields"), col("symbol_at")).alias("symbol"),
        get_field(col("fields"), col("weight_at")).alias("weight_text"),
    )
    # Predicate pushdown duplicates a projection's expressions but stops at a generator. Using inline() ensures
    # each line is split only once, regardless of downstream filters.
    return (
        records.select("*", inline(array(fields)))
        .withColumn(
            "weight", finite(parse_decimal(replace("weight_text", lit("%"), lit(""))))
        )
        .withColumn("line_fault", line_error)
    )


def list_candidate_files(drop: FileDrop, catalog: DataFrame) -> DataFrame:
    """Return a materialized listing of the CSV files in each index's folder, with file name and header metadata."""
    return materialize(
        drop.csv_files()
        .join(
            catalog.select("index_name", col("holdings_folder").alias("folder")),
            "folder",
        )
        .withColumns(
            {
                "snapshot_date": parse_file_date(
                    col("file_name"), concat("index_name", lit(HOLDINGS_INFIX))
                ),
                "weight_at": _find_column_by_keywords(WEIGHT_KEYWORDS),
                "symbol_at": _find_column_by_keywords(SYMBOL_KEYWORDS),
            }
        )
    )


def _read_parsed_lines(drop: FileDrop, candidates: DataFrame) -> DataFrame:
    # A file name matches at most one index, so no line is read twice.
    dated_files = candidates.filter("snapshot_date IS NOT NULL").select(
        "file_id", "header", "symbol_at", "weight_at"
    )
    parsed_lines = _parse_records(drop.checked_records(dated_files))
    return parsed_lines.select(
        "file_id", "line_id", "symbol", "weight", "line_fault", "open_quote", "too_wide"
    )


def check_holdings_files(drop: FileDrop, candidates: DataFrame) -> DataFrame:
    """Validate the candidate files, adding their ``status``, kept and dropped row counts, and weight scale."""
    return _with_file_status(candidates, _read_parsed_lines(drop, candidates))


def _with_file_status(candidates: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    is_valid = col("line_fault").isNull()
    line_stats = parsed_lines.groupBy("file_id").agg(
        count_if(is_valid).alias("kept_rows"),
        count_if(~is_valid).alias("dropped_rows"),
        bool_or(is_valid & (col("weight") > 1)).alias("is_percent"),
        *aggregate_line_errors(),
    )
    used_positions = [col("weight_at"), col("symbol_at")]
    conflicts = F.filter(
        "header",
        lambda name, i: name.isin(*STANDARD_COLUMN_NAMES)
        & ~(i + 1).isin(used_positions),
    )
    status = (
        when(col("snapshot_date").isNull(), "bad_name")
        .when(col("reason").isNotNull(), unreadable_status())
        .when(col("weight_at").isNull(), "no_weight_column")
        .when(col("symbol_at").isNull(), "no_symbol_column")
        .when(
            (col("weight_at") == col("symbol_at")) | (size(conflicts) > 0),
            "ambiguous_columns",
        )
        .otherwise("loaded")
    )
    return (
        candidates.join(line_stats, "file_id", "left")
        .fillna({"kept_rows": 0, "dropped_rows": 0, "is_percent": False})
        .withColumn("reason", unreadable_reason())
        .withColumn("status", status)
    )


def build_ingest_report(checked_files: DataFrame) -> DataFrame:
    """Report each file's ingestion status. Selected columns, row counts and scale are null unless it was loaded."""
    details = {
        "symbol_column": try_element_at("header", col("symbol_at")),
        "weight_column": try_element_at("header", col("weight_at")),
        **{name: col(name) for name in ("kept_rows", "dropped_rows", "is_percent")},
    }
    detail_cols = [
        when(col("status") == "loaded", value).alias(name)
        for name, value in details.items()
    ]
    return checked_files.select(
        "index_name", "file_name", "snapshot_date", "status", *detail_cols
    )


def _loaded(checked_files: DataFrame) -> DataFrame:
    return checked_files.filter("status = 'loaded'").select(
        "file_id",
        "file_name",
        "landed_at",
        "index_name",
        "snapshot_date",
        "symbol_at",
        "weight_at",
        "is_percent",
    )


def _read_loaded_lines(drop: FileDrop, checked_files: DataFrame) -> DataFrame:
    return _parse_records(drop.records(_loaded(checked_files)))


def read_holdings_rows(drop: FileDrop, checked_files: DataFrame) -> DataFrame:
    """Read the valid rows of the loaded files.

    If any valid row in a file has a weight above 1, all its weights are treated as percentages and divided by 100.
    """
    return _scale_valid_rows(_read_loaded_lines(drop, checked_files))


def _scale_valid_rows(loaded_lines: DataFrame) -> DataFrame:
    return (
        loaded_lines.filter("line_fault IS NULL")
        .withColumn("weight", expr("if(is_percent, weight / 100, weight)"))
        .select(*HOLDINGS_COLUMNS, "landed_at", "file_id")
    )


class CleanedHoldings(NamedTuple):
    """The checked files and their valid rows, both backed by materialized tables."""

    files: DataFrame
    rows: DataFrame


def clean_holdings(
    drop: FileDrop, catalog: DataFrame, read_once: bool = False
) -> CleanedHoldings:
    """Validate and clean the files of all catalogued indices, parsing each line once for both steps.

    With ``read_once``, the cleaned rows are scaled lazily instead of being materialized separately.
    """
    candidates = list_candidate_files(drop, catalog)
    parsed_lines = materialize(
        _read_parsed_lines(drop, candidates), options=LINE_ID_NO_DICTIONARY_OPTIONS
    )
    files = materialize(_with_file_status(candidates, parsed_lines))
    rows = _scale_valid_rows(parsed_lines.join(_loaded(files), "file_id"))
    return CleanedHoldings(files, rows if read_once else materialize(rows))


def get_dropped_lines(drop: FileDrop, checked_files: DataFrame) -> DataFrame:
    """Return the invalid lines dropped from the loaded files, with the reason and raw text."""
    return (
        _read_loaded_lines(drop, checked_files.filter("dropped_rows > 0"))
        .filter("line_fault IS NOT NULL")
        .selectExpr(
            "index_name",
            "line_id",
            "file_name",
            "line_fault AS reason",
            "symbol",
            "weight_text",
            "line_text",
        )
    )
