"""End-to-end CLI tests, from CSV files on disk to printed reports."""

import json
from pathlib import Path

import pandas as pd
import pytest

from betaloom.cli import main
from betaloom.plans import stages
from betaloom.plans.index_reports import index_summary

CATALOG_ENTRY = {
    "name": "SMALL",
    "holdings_folder": "small",
    "holdings_consolidated_file": "small.parquet",
}
FILES = {
    "raw_data/inbox/master_factor_betas_01_12_2024.csv": "Symbol,Company Name,1,2\nAA,Alpha,9,1\nAAB,Beta,3,4\nCC,,1,2",
    "raw_data/transformed/master_factor_betas_01_05_2024.csv": (
        "Symbol,Company Name,2,1,89\nAA,Alpha,1,0.5,1.25\nAAB,Beta,,-1,1.375"
    ),
    "raw_data/small/SMALL_Holdings_01_05_2024.csv": "Ticker,Weight (%)\nAA,75%\nAAB,25%",
    "raw_data/small/SMALL_Holdings_01_12_2024.csv": "Symbol,Weight\nAA,1",
    "config.json": json.dumps({"indices": {"SMALL": CATALOG_ENTRY}}),
}
EXPORT_PATH = "data_marts/SMALL_weekly_factor_betas.csv"


def write_files(folder: Path) -> None:
    for path, text in FILES.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(text)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("root")
    write_files(folder)
    assert (
        main(["run", str(folder), "SMALL", "--export-csv", "--raw-folder", "inbox"])
        == 0
    )
    return folder


def test_resumed_run_is_unaffected_by_its_own_output_files(root, tmp_path, monkeypatch):
    def interrupt(*args):
        raise InterruptedError

    write_files(tmp_path)
    # The output folder sorts first, which shifts the position of every file in the second listing.
    options = [
        "--export-csv",
        "--raw-folder",
        "inbox",
        "--new-transformed-folder",
        "added",
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, "store_panel", interrupt)
        main(["run", str(tmp_path), "SMALL", *options])
    assert main(["run", str(tmp_path), "SMALL", *options, "--resume"]) == 0
    assert (tmp_path / EXPORT_PATH).read_text() == (root / EXPORT_PATH).read_text()


def test_individual_stages_produce_same_export_and_downstream_tables(
    spark, root, tmp_path, capsys
):
    write_files(tmp_path)
    commands = [
        "audit",
        "normalize",
        "build-panel",
        "build-holdings SMALL",
        "build-series SMALL",
        "export SMALL",
    ]
    for name, *args in [
        *map(str.split, commands),
        ("tables", str(tmp_path / "tables")),
    ]:
        assert main([name, str(tmp_path), *args, "--raw-folder", "inbox"]) == 0
    assert "failed" in capsys.readouterr().out
    assert (tmp_path / EXPORT_PATH).read_text() == (root / EXPORT_PATH).read_text()

    summary = index_summary(spark, str(tmp_path / "tables")).where("factor <= 2")
    exported = pd.read_csv(root / EXPORT_PATH, index_col="Date")
    assert [
        row.mean_beta for row in summary.orderBy("factor").collect()
    ] == pytest.approx(list(exported.mean())[:2])


def test_synced_warehouse_produces_same_export_after_migration_and_bucketing(
    root, tmp_path, capsys
):
    write_files(synced_dir := tmp_path / "synced")
    # The exit code is 1 because the built-in indices have no holdings folders.
    assert main(["sync", str(synced_dir), "--raw-folder", "inbox"]) == 1
    assert "SMALL_Holdings_01_12_2024.csv" in capsys.readouterr().out

    for name, *args in [
        ("take-over", str(synced_dir)),
        ("colocate",),
        ("build-series", "SMALL"),
        ("export", "SMALL"),
    ]:
        assert (
            main(
                [
                    name,
                    str(tmp_path / "new"),
                    *args,
                    "--config",
                    str(synced_dir / "config.json"),
                ]
            )
            == 0
        )
    assert (tmp_path / "new" / EXPORT_PATH).read_text() == (
        root / EXPORT_PATH
    ).read_text()


def test_rerun_produces_same_export_and_reports_failed_indices(root, capsys):
    export_path = root / EXPORT_PATH
    baseline = export_path.read_text().splitlines()
    assert baseline[:2] == [
        "Date,1,2,89",
        "2024-01-05,0.125,0.75,1.28125",
    ] and baseline[2].startswith("2024-01-12,")

    assert main(["run", str(root), "--export-csv", "--raw-folder", "inbox"]) == 1
    assert "no_folder" in capsys.readouterr().out
    assert export_path.read_text().splitlines() == baseline


@pytest.mark.parametrize(
    ("command", "exit_code", "printed"),
    [
        ("indices", 0, "Dow Jones"),
        ("run SMALL --validate-only", 0, "true |"),
        ("panel", 0, "2024-01-12"),
        ("summary SMALL", 0, "0.125"),
        ("summary LARGE", 1, ""),
        ("dashboard SMALL", 0, "correlation"),
        ("groups SMALL --end-date 2024-01-05", 0, "0.4375"),
        ("ticker SMALL aab --factors 1", 0, "0.125"),
        ("ticker SMALL zz", 1, "AAB"),
        ("lookup", 0, "Alpha"),
        ("lookup aab", 0, "Beta"),
        ("lookup b", 0, "AAB"),
        ("export SMALL", 0, "SMALL_weekly_factor_betas.csv"),
        ("report", 0, "most_missed_symbols"),
        ("report catalog_outputs", 0, "written"),
        ("report coverage --version 1", 0, "100.0"),
        ("panel", 0, "|89 "),
        ("summary SMALL", 0, "|89 "),
        (
            "dashboard SMALL --factors 89",
            0,
            "|89    |2024-01-05   |1              |1.28125",
        ),
        ("ticker SMALL aab --factors 89", 0, "1.375"),
        ("lookup aab", 0, "[89, "),
    ],
)
def test_warehouse_report_commands(root, capsys, command, exit_code, printed):
    name, *args = command.split()
    assert main([name, str(root), *args]) == exit_code
    assert printed in capsys.readouterr().out
