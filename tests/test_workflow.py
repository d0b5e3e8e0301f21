import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from betaloom.errors import VerificationError
from betaloom.operators import panel
from betaloom.plans.panel import build_beta_panel
from betaloom.sinks.warehouse import Warehouse


def test_stored_panel_is_sorted_and_includes_all_input_factors(
    spark, odd_dir, tmp_path
):
    build_beta_panel(spark, odd_dir, str(tmp_path))
    part_files = sorted(tmp_path.glob("tables/beta_panel/*/part-*.snappy.parquet"))
    panel_table = pq.read_table(part_files, partitioning=None)
    assert panel_table.column_names[6:] == [
        "f1",
        "f2",
        "f3",
        "f007",
        "f7",
        "f88",
        "f91",
    ]
    sort_keys = [("symbol", "ascending"), ("snapshot_date", "ascending")]
    assert panel_table.equals(panel_table.sort_by(sort_keys, null_placement="at_start"))
    rejected_df = Warehouse(spark, str(tmp_path)).report("rejected_snapshots").read()
    assert {row.reason for row in rejected_df.collect()} == {
        None,
        "blank_header",
        "open_quote",
        "too_many_fields",
    }


def test_panel_with_missing_rows_fails_verification(spark, odd_dir, monkeypatch):
    original_panel_rows = panel.panel_rows
    monkeypatch.setattr(
        panel,
        "panel_rows",
        lambda *args: original_panel_rows(*args).where("symbol != 'AA'"),
    )
    with pytest.raises(VerificationError):
        build_beta_panel(spark, odd_dir)
