"""Tests for revisions between warehouse versions, checked against hand-calculated values."""

from datetime import date

import pytest

from betaloom.cli import main
from betaloom.errors import MissingTableError
from betaloom.operators.series import compute_weighted_series
from betaloom.operators.vectors import unpack_betas
from betaloom.plans.revisions import compare_versions
from betaloom.runtime import create_local_df
from betaloom.sinks.warehouse import Warehouse
from tests.comparison import collect_sorted_tuples

DAY = date(2024, 1, 5)
UNCHANGED = [
    ("SAME", "AA", 1.0),
    ("RESTATED", "AA", 0.5),
    ("RESTATED", "BB", 0.5),
    ("WIDENED", "DD", 1.0),
]


def commit(
    warehouse: Warehouse,
    factors: list[str],
    betas: dict[str, list],
    positions: list[tuple],
) -> None:
    panel = create_local_df(
        warehouse.spark,
        [(DAY, *row) for row in betas.items()],
        "snapshot_date date, symbol string, betas array<float>",
    )
    holdings = create_local_df(
        warehouse.spark,
        [(DAY, *row) for row in UNCHANGED + positions],
        "snapshot_date date, index_name string, symbol string, weight double",
    )
    with warehouse.transaction() as txn:
        txn.panel.replace(unpack_betas(panel, factors))
        txn.holdings.replace(holdings)
        txn.series.replace(
            unpack_betas(
                compute_weighted_series(holdings, panel, len(factors)), factors
            )
        )


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("revised")))
    commit(
        warehouse,
        ["1"],
        {"AA": [1], "BB": [0], "CC": [-0.5], "DD": [1]},
        [
            ("REPEATED", "AA", 1.0),
            ("REPEATED", "CC", 1.0),
            ("CANCELLED", "AA", 1.0),
            ("GONE", "AA", 1.0),
        ],
    )
    commit(
        warehouse,
        ["1", "89"],
        {"AA": [1, None], "BB": [1, None], "CC": [-0.5, None], "DD": [1, 0.75]},
        [("REPEATED", symbol, 1.0) for symbol in ("AA", "AA", "CC")]
        + [("CANCELLED", "AA", 1.0), ("CANCELLED", "CC", -1.0), ("NEW", "BB", 1.0)],
    )
    warehouse.save_reports(exports=spark.range(1))
    return warehouse


def test_latest_revisions_are_attributed_to_weight_and_beta_changes(warehouse):
    assert collect_sorted_tuples(compare_versions(warehouse).drop("snapshot_date")) == [
        ("CANCELLED", "revised", 2, None, 1, 0),
        ("GONE", "withdrawn", 2, None, 1, 0),
        ("NEW", "added", 2, None, 1, 1),
        ("REPEATED", "revised", 1, 0.25, 1, 0),
        ("RESTATED", "revised", 1, 0.5, 0, 1),
        ("WIDENED", "revised", 1, 0.75, 0, 1),
    ]


def test_compare_command_reports_no_revisions_for_unchanged_series(warehouse, capsys):
    assert main(["compare", warehouse.root.uri, "--since", "2"]) == 0
    stdout = capsys.readouterr().out
    assert "restated_members" in stdout and str(DAY) not in stdout


@pytest.mark.parametrize(
    "versions", [{"version": 1}, {"since": 0}, {"since": 9}, {"version": -1}]
)
def test_compare_raises_when_version_or_series_is_missing(warehouse, versions):
    with pytest.raises(MissingTableError):
        compare_versions(warehouse, **versions)
