"""Tests for writing outputs to an arbitrary number of catalog paths."""

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from betaloom.filesystem import Location
from betaloom.sinks import catalog_outputs


def test_tasks_write_each_output_sorted_across_part_files(
    spark, settings, tmp_path, monkeypatch
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    df = spark.range(30_000).selectExpr(
        "string(least(id, 2)) AS index_name", "-id AS n"
    )
    paths_df = spark.range(4).selectExpr(
        "string(id) AS index_name", "'marts/' || id AS path"
    )
    assert catalog_outputs.write_to_paths(
        df, paths_df, Location(spark, tmp_path), ["n"]
    ).isEmpty()

    parts = {
        folder.name: sorted(folder.iterdir())
        for folder in (tmp_path / "marts").iterdir()
    }
    actual = {
        name: [n for path in paths for n in pq.read_table(path)["n"].to_pylist()]
        for name, paths in parts.items()
    }
    assert actual == {"0": [0], "1": [-1], "2": list(range(-29_999, -1))}
    assert len(parts["2"]) > 1 and pq.read_schema(parts["2"][0]).names == ["n"]
