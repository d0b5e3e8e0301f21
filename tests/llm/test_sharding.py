import re
import zlib
from collections import Counter
from math import comb

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from betaloom.llm.queries import shard_report
from betaloom.llm.sharding import (
    sample_communication_matrix,
    hypergeometric_sql,
    shuffle_into_shards,
    write_shards,
)
from tests.comparison import get_physical_plan, collect_sorted_tuples
from tests.llm.corpus_cases import (
    assert_rows,
    documents,
    make_edge_case_documents,
    write_corpus,
)


def assert_shards_balanced_and_contiguous(assignments, n_rows, n_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert len(assignments) == n_rows
    assert {sizes[shard] for shard in range(n_shards)} <= {
        n_rows // n_shards,
        -(-n_rows // n_shards),
    }
    assert sorted(assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]


@pytest.mark.parametrize(
    ("draws", "good", "total"),
    [(5, 8, 20), (9, 7, 10), (300, 400, 1000), (0, 0, 0), (4, 6, 6)],
)
def test_samples_follow_hypergeometric_distribution(spark, draws, good, total):
    sample_col = expr(hypergeometric_sql(f"{draws}L", f"{good}L", f"{total}L", "id"))
    counts = Counter(row[0] for row in spark.range(4000).select(sample_col).collect())
    pmf = [
        comb(good, k) * comb(total - good, draws - k) / comb(total, draws)
        for k in range(draws + 1)
    ]
    assert (
        np.abs(
            np.cumsum([counts[k] / 4000 for k in range(draws + 1)]) - np.cumsum(pmf)
        ).max()
        < 0.03
    )


def test_samples_from_large_population_have_expected_mean_and_stddev(spark):
    sample_col = expr(
        hypergeometric_sql(f"{10**12}L", f"{10**12}L", f"{2 * 10**12}L", "id")
    ).alias("n")
    z_scores = (spark.range(4000).select(sample_col).toPandas().n - 10**12 // 2) / (
        10**12 / 8
    ) ** 0.5
    assert abs(z_scores.mean()) < 0.06 and abs(z_scores.std() - 1) < 0.05


def test_large_matrix_is_sampled_in_parallel_and_matches_permutation_distribution(
    spark,
):
    sizes = spark.range(300).selectExpr("int(id) AS source", "600L AS n")
    cells = (
        sample_communication_matrix(sizes, 180_000, 300, seed=3)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        set(cells.groupby("source").n.sum())
        == set(cells.groupby("target").n.sum())
        == {600}
    )
    assert cells.task.value_counts(normalize=True).max() < 0.3
    reference_counts = np.bincount(
        np.random.default_rng(0).permutation(180_000) // 600 * 300
        + np.arange(180_000) // 600
    )
    frequencies = [
        np.bincount(counts, minlength=30)[1:] / 90_000
        for counts in (cells.n, reference_counts)
    ]
    assert np.abs(np.subtract(*frequencies)).max() < 0.008


def test_matrix_has_exact_row_and_column_sums(spark):
    sizes = spark.createDataFrame(
        [(0, 700), (2, 1), (3, 250), (4, 52)], "source int, n long"
    )
    cells = sample_communication_matrix(sizes, 1003, 21, seed=1).toPandas()
    assert cells.groupby("source").n.sum().to_dict() == {0: 700, 2: 1, 3: 250, 4: 52}
    assert cells.groupby("target").n.sum().tolist() == [
        (t + 1) * 1003 // 21 - t * 1003 // 21 for t in range(21)
    ]


def test_shuffle_is_balanced_deterministic_and_uncorrelated_with_input_order(spark):
    def run_shuffle(seed):
        return (
            shuffle_into_shards(spark.range(0, 6001, 1, 5), 6, seed, target_rows=400)
            .orderBy("id")
            .toPandas()
        )

    rows = run_shuffle(1)
    assert rows.id.tolist() == list(range(6001))
    assert_shards_balanced_and_contiguous(list(zip(rows.shard, rows.slot)), 6001, 6)
    assert abs(rows.id.corr(rows.slot)) < 0.05 and abs(rows.slot.autocorr()) < 0.05
    # Chi-squared test of source partition vs. shard (20 degrees of freedom): neither skewed nor too uniform to be random.
    assert (
        5
        < ((pd.crosstab(rows.id // 1201, rows.shard) - 200) ** 2 / 200).to_numpy().sum()
        < 50
    )
    assert (
        rows.equals(run_shuffle(1))
        and (rows.shard == run_shuffle(2).shard).mean() < 0.2
    )


def test_sharding_handles_edge_cases(spark, tmp_path):
    rows = make_edge_case_documents()
    report = shard_report(spark, write_corpus(tmp_path, rows))
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_rows(
        report.drop("shard", "slot"),
        [
            (i, len(data) + 16, zlib.crc32(data), "rows", None)
            for i, data in encoded_rows
        ],
    )
    assert_shards_balanced_and_contiguous(
        collect_sorted_tuples(report, "shard", "slot"), len(rows), 40
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report))


def test_write_shards_preserves_all_rows_and_columns(spark, tmp_path):
    docs = documents(spark, [(1, "same")] * 7)
    write_shards(shuffle_into_shards(docs, 1), str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(stored.drop("shard", "slot"), docs.drop("shard", "slot").collect())
    assert_shards_balanced_and_contiguous(
        collect_sorted_tuples(stored, "shard", "slot"), 7, 1
    )


def test_report_reads_from_written_shards_containing_full_text(spark, tmp_path):
    rows = make_edge_case_documents()
    output_dir = str(tmp_path / "shards")
    report = shard_report(spark, write_corpus(tmp_path, rows), output_dir)
    stored = spark.read.parquet(output_dir)
    assert_rows(stored.select("doc_id", "text"), rows)
    assert collect_sorted_tuples(
        report, "doc_id", "shard", "slot"
    ) == collect_sorted_tuples(stored, "doc_id", "shard", "slot")
    assert sorted(report.inputFiles()) == sorted(stored.inputFiles())
