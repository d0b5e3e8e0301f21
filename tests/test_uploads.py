"""Tests for raw snapshots that are uploaded incrementally."""

from datetime import UTC, datetime, timedelta

import pytest

from betaloom.operators import audit
from betaloom.runtime import create_local_df
from betaloom.sinks.warehouse import Warehouse
from betaloom.sources.drop import FileDrop
from betaloom.sources.tables import FILES_SCHEMA, LINES_SCHEMA
from betaloom.streaming.uploads import ARRIVALS_SCHEMA, UploadTracker
from tests.comparison import collect_sorted_tuples


def test_file_is_normalized_once_per_completion_and_reopened_by_late_line(
    spark, settings, tmp_path, monkeypatch
):
    settings("spark.sql.shuffle.partitions", 2)
    files = [
        (file_id, "raw", name, "Symbol,Company Name,1", None)
        for file_id, name in enumerate(["a.csv", "b.csv"])
    ]
    file_drop = FileDrop(
        create_local_df(spark, files, FILES_SCHEMA),
        create_local_df(spark, [], LINES_SCHEMA),
    )
    audited_files = []
    original_audit = audit.audit_and_keep_tallies
    input_dir = str(tmp_path / "inbox")

    def audit_spy(drop):
        audited_files.extend(
            name for (name,) in collect_sorted_tuples(drop.files, "file_name")
        )
        return original_audit(drop)

    def ingest_lines(*lines: tuple[int, int | None, str | None]) -> UploadTracker:
        """Ingest lines, using each line ID as its arrival minute. Each call simulates an application restart."""
        rows = [
            (*line, datetime(2024, 1, 5, tzinfo=UTC) + timedelta(minutes=line[0]))
            for line in lines
        ]
        create_local_df(spark, rows, ARRIVALS_SCHEMA).write.mode("append").parquet(
            input_dir
        )
        tracker = UploadTracker(file_drop, Warehouse(spark, str(tmp_path / "out")))
        tracker.follow(spark.readStream.schema(ARRIVALS_SCHEMA).parquet(input_dir))
        return tracker

    monkeypatch.setattr(audit, "audit_and_keep_tallies", audit_spy)
    ingest_lines((0, 0, "AA,a,9"), (1, 0, " "))
    assert ingest_lines((30, 0, "BB,b,1"), (59, 1, "AA,a,1")).versions().isEmpty()

    # The first file completes 30 minutes after its last line, even if the row advancing event time has no file ID.
    tracker = ingest_lines((60, None, None))
    low, high = (pytest.approx([(100 * rank / 3 - 50.5) / 34]) for rank in (1, 2))
    assert collect_sorted_tuples(
        tracker.current(), "line_id", "leading_text", "betas"
    ) == [(0, "AA,a,", high), (30, "BB,b,", low)]

    # Simulate a crash just before that batch was committed to the checkpoint.
    commits_dir = tmp_path / "out/streams/uploads/checkpoint/commits"
    for commit_file in commits_dir.glob(
        f"*{max(int(file.name) for file in commits_dir.glob('[0-9]*'))}*"
    ):
        commit_file.unlink()
    tracker = ingest_lines((61, 0, "CC,c,1,one field too many"))
    tracker.close()
    tracker.close()
    assert audited_files == ["a.csv", "a.csv", "b.csv"] and tracker.current().isEmpty()
    assert collect_sorted_tuples(
        tracker.versions(), "file_name", "version", "line_id", "status"
    ) == [
        *(("a.csv", 1, line_id, "done") for line_id in (0, 30)),
        *(("a.csv", 2, line_id, "unreadable") for line_id in (0, 30, 61)),
        ("b.csv", 1, 59, "passed"),
    ]
