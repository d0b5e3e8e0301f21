import numpy as np
import pytest

from betaloom.operators.normalize import SCALE_COLUMNS, normalize
from betaloom.operators.vectors import compute_beta_statistics, concat_strips
from betaloom.plans.normalization import (
    approx_normalize_snapshots,
    normalize_failed_snapshots,
    snapshot_zscores,
)
from betaloom.runtime import materialize, create_local_df
from betaloom.sinks.warehouse import Warehouse
from tests.comparison import (
    assert_same_rows,
    query_expected_rows,
    collect_sorted_tuples,
)
from tests.odd_tables import make_delivery_tables, make_snapshot_files, write_tables


def normalized(spark, snapshots: list[np.ndarray], **options) -> np.ndarray:
    vectors = [
        (snapshot_id, row)
        for snapshot_id, snapshot in enumerate(snapshots)
        for row in snapshot
    ]
    rows = [
        (i, snapshot_id, [None if np.isnan(x) else x for x in row])
        for i, (snapshot_id, row) in enumerate(vectors)
    ]
    df = create_local_df(spark, rows, "row int, snapshot int, betas array<double>")
    stats_df = compute_beta_statistics(
        df,
        ["snapshot"],
        SCALE_COLUMNS,
        {"row_count": "count(*)"},
        snapshots[0].shape[1],
    )
    result_df = normalize(
        df,
        materialize(concat_strips(stats_df, ["snapshot"])),
        "snapshot",
        "row",
        **options,
    )
    return np.array(
        [betas for _, betas in collect_sorted_tuples(result_df, "row", "betas")],
        dtype=float,
    )


def reference_normalization(snapshot: np.ndarray) -> np.ndarray:
    """Compute the expected normalization by applying its definition to each value."""
    zscores = np.full(snapshot.shape, np.nan)
    for factor, column in enumerate(snapshot.T):
        observed = column[~np.isnan(column)]
        if len(observed):
            zscores[:, factor] = (
                0
                if len(set(observed)) == 1
                else (column - observed.mean()) / observed.std(ddof=1)
            )
    pooled_z = zscores[~np.isnan(zscores)]

    def compute_beta(z: float) -> float:
        if np.isnan(z) or len(pooled_z) < 2:
            return np.nan
        rank = (
            1
            if z == pooled_z.min()
            else len(pooled_z) if z == pooled_z.max() else (pooled_z <= z).sum() - 1
        )
        return (100 * rank / (len(pooled_z) + 1) - 50.5) / 34

    return np.array([[compute_beta(z) for z in row] for row in zscores])


def test_two_lowest_distinct_values_have_same_rank(spark):
    betas = normalized(spark, [np.array([[1.0], [2.0], [3.0], [4.0], [5.0]])])
    assert (betas.ravel() * 34 + 50.5) / 100 * 6 == pytest.approx([1, 1, 2, 3, 5])


@pytest.mark.parametrize(
    ("block_cells", "direct_blocks"),
    [(1_000_000, 256), (150, 256), (7, 256), (150, 1), (7, 1)],
)
def test_ranks_are_independent_of_block_size_and_shuffle_strategy(
    spark, block_cells, direct_blocks
):
    rng = np.random.default_rng(0)
    normal = rng.normal(size=(200, 4))
    normal[rng.random(normal.shape) < 0.1] = np.nan
    tied = np.column_stack(
        [
            np.full(90, 0.1),
            rng.integers(0, 3, 90) ** 2.5,
            np.full(90, np.nan),
            rng.normal(size=90),
        ]
    )
    tied[0] = [np.nan, 1e9, np.nan, -1e9]
    sparse = np.full((60, 4), np.nan)
    sparse[[7, 30, 31], 2] = [1, 2, 5]
    snapshots = [
        normal,
        tied,
        sparse,
        np.full((50, 4), 2.0),
        np.full((50, 4), np.nan),
        np.array([[1, *[np.nan] * 3]]),
    ]

    expected = np.vstack([reference_normalization(snapshot) for snapshot in snapshots])
    actual = normalized(
        spark, snapshots, block_cells=block_cells, direct_blocks=direct_blocks
    )
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_normalized_files_preserve_names_headers_and_leading_fields(
    spark, odd_dir, tmp_path
):
    normalize_failed_snapshots(spark, odd_dir, str(tmp_path))
    folder = tmp_path / "raw_data" / "new_transformed"
    suffixes = ["01_05_2024", "01_12_2024", "02_09_2024", "03_01_2024", "latest"]
    assert {file.name for file in folder.glob("*.csv")} == {
        f"master_factor_betas_{suffix}.csv" for suffix in suffixes
    }

    header, *lines = (
        (folder / "master_factor_betas_01_12_2024.csv").read_text().splitlines()
    )
    assert header == "Symbol,Company Name,3,2,1,90,Price"
    assert [line.split(",")[:2] for line in lines] == [
        ["AA", '"a""b"'],
        ["BB", "xy"],
        ["CC", ""],
        ["DD", "d"],
    ]
    assert {line.count(",") for line in lines} == {6}
    assert (
        collect_sorted_tuples(
            Warehouse(spark, str(tmp_path)).report("normalized_audit").read(), "status"
        )
        == [("passed",)] * 5
    )


def test_approx_normalization_is_within_tolerance_and_monotonic(spark, tmp_path):
    rng = np.random.default_rng(1)
    columns = [
        rng.lognormal(0, 3, 6000),
        rng.normal(size=6000),
        rng.integers(0, 4, 6000) ** 1.5,
        np.full(6000, 9.0),
    ]
    large_csv = [
        "Symbol,Company Name,1,2,3,4",
        *(",".join(["S", "Name", *map(str, row)]) for row in zip(*columns)),
    ]
    data_dir = write_tables(
        tmp_path,
        make_delivery_tables(
            "snapshot", make_snapshot_files() | {"raw/large.csv": large_csv}
        ),
    )

    approximate = approx_normalize_snapshots(spark, data_dir).toArrow()
    assert_same_rows(
        approximate,
        query_expected_rows(data_dir, "normalize_failed_snapshots"),
        tolerance=0.005,
    )
    joined = approximate.join(
        query_expected_rows(data_dir, "snapshot_zscores").select([1, 2, 4]),
        ["line_id", "position"],
    )
    for _, group in joined.drop_null().to_pandas().groupby(["file_name", "position"]):
        assert group.sort_values("z").beta.is_monotonic_increasing
        assert (group.groupby("z").beta.nunique() == 1).all()


def test_zscores_are_shift_and_scale_invariant(spark, tmp_path):
    lines = [
        f"S,s,{x},{x + 10**9},{x + 10**12},{x}e200,{x}e-200,{x if x < 4 else 1e200}"
        for x in (1, 2, 4)
    ]
    data_dir = write_tables(
        tmp_path,
        make_delivery_tables(
            "snapshot", {"raw/a.csv": ["Symbol,Name,1,2,3,4,5,6", *lines, "S"]}
        ),
    )
    zscores = np.array(
        collect_sorted_tuples(
            snapshot_zscores(spark, data_dir), "position", "line_id", "z"
        ),
        float,
    )[:, 2].reshape(6, 4)
    baseline = np.array([-4, -1, 5, np.nan]) / np.sqrt(21)
    np.testing.assert_allclose(
        zscores,
        [*[baseline] * 5, np.array([-1, -1, 2, np.nan]) / np.sqrt(3)],
        atol=1e-12,
    )
