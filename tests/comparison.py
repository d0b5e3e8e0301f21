"""Test helpers for comparing results, ignoring row order and allowing for floating-point error."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from betaloom.cross_check import build_duckdb_sql
from betaloom.sources.tables import SCHEMAS


def query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def query_expected_rows(data_dir: str, statement: str) -> pa.Table:
    return query(data_dir, build_duckdb_sql(statement))


def read_stored_betas(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the symbols and dates of beta_history, and its betas as a matrix with NaN for missing values."""
    history = query(data_dir, "FROM beta_history").to_pandas()
    betas = history.filter(regex=r"^f\d+$").to_numpy(float)
    return history[["symbol", "snapshot_date"]], np.where(
        np.isfinite(betas), betas, np.nan
    )


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of every file under ``folder``, for detecting rewrites."""
    return {
        str(file.relative_to(folder)): file.stat().st_mtime_ns
        for file in folder.rglob("*")
        if file.is_file()
    }


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def _flatten_and_sort(table: pa.Table) -> pa.Table:
    """Flatten each array into a length column and one column per element, then sort the rows in canonical order."""
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            columns[f"{name}.size"] = pc.list_value_length(column)
            max_length = pc.max(columns[f"{name}.size"]).as_py() or 0
            padded = [
                (values or []) + [None] * (max_length - len(values or []))
                for values in column.to_pylist()
            ]
            columns |= {
                f"{name}_{i}": pa.array(values, pa.float64())
                for i, values in enumerate(zip(*padded))
            }
        else:
            columns[name] = column
    exact_cols = [
        column for column in columns.values() if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        column.cast(pa.float64())
        for column in columns.values()
        if pa.types.is_floating(column.type)
    ]
    # Sort by quantised floats first, so rounding error in one column does not override a real difference in the next.
    # The arbitrary offset keeps short decimals away from the bucket boundaries.
    quantized_cols = [
        pc.floor(pc.add(pc.multiply(column, 1e7), 0.318)) for column in float_cols
    ]
    keys = pa.table(
        {
            str(i): column
            for i, column in enumerate(exact_cols + quantized_cols + float_cols)
        }
    )
    return pa.table(columns).take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )

    def get_schema(table: pa.Table) -> list[tuple]:
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} instead of {get_schema(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = _flatten_and_sort(actual), _flatten_and_sort(expected)
    assert actual.column_names == expected.column_names
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        equal = actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        if pa.types.is_floating(actual_col.type):
            equal &= np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=tolerance,
                equal_nan=True,
            )
        else:
            equal &= pc.fill_null(pc.equal(actual_col, expected_col), True).to_numpy()
        if not equal.all():
            row_index, display_cols = int(equal.argmin()), list(
                dict.fromkeys([*actual.column_names[:5], name])
            )
            examples = [
                table.select(display_cols).slice(row_index, 1).to_pylist()[0]
                for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs in {(~equal).sum()} rows, as {examples[0]} instead of {examples[1]}"
            )
