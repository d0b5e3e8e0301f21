"""Tests for shuffle behavior during ingestion into a live warehouse."""

import re

from betaloom.plans.incremental import HistoryStore
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.tables import InputTables
from betaloom.streaming.snapshots import PanelIngest


def test_ingestion_does_not_shuffle_by_file_id(spark, odd_dir, tmp_path, written_plans):
    tables = InputTables(spark, odd_dir)
    ingest = PanelIngest(tables, Warehouse(spark, str(tmp_path)))
    ingest(tables.read("snapshot_lines"), 0)
    plans = [
        plan
        for path, plan in written_plans.items()
        if re.search("/(arrivals|live_panel)", path)
    ]
    assert len(plans) == 2 and not any(
        "hashpartitioning(file_id" in plan for plan in plans
    )
    assert not ingest.table.read().isEmpty()


def test_seed_betas_shuffles_vectors_and_preserves_values(
    spark, odd_dir, tmp_path, written_plans
):
    tables = InputTables(spark, odd_dir)
    history = HistoryStore(tables, Warehouse(spark, str(tmp_path)))
    source_df = tables.read("beta_history")
    history.seed_betas()
    (shuffle_input,) = re.findall(r"\) Exchange\n(.*)", *written_plans.values())
    assert "betas" in shuffle_input and "f88" not in shuffle_input
    stored_df = history.betas.read().select(*source_df.columns)
    assert sorted(map(repr, stored_df.collect())) == sorted(
        map(repr, source_df.collect())
    )
