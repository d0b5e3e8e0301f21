import numpy as np
import pytest

from betaloom.errors import MissingTableError
from betaloom.filesystem import Location
from betaloom.llm.queries import benchmark_search
from betaloom.llm.search import descent, index
from betaloom.llm.search.descent import TopKSearch, QueryTerms
from betaloom.llm.search.index import SearchIndex
from betaloom.llm.search.treap import K2Treap
from betaloom.llm.statements import TOP_DOCUMENTS_SQL
from tests.llm.corpus_cases import (
    assert_rows,
    documents,
    make_edge_case_documents,
    generate_prose,
    write_corpus,
)
from tests.llm.duckdb_corpus import query_corpus


def make_impact_matrix(seed: int, n_terms: int, n_docs: int) -> np.ndarray:
    """Return a term-document matrix of impact scores from 1 to 9, with increasingly sparse rows."""
    rng = np.random.default_rng(seed)
    impacts = rng.integers(1, 10, (n_terms, n_docs)) * (
        rng.random((n_terms, n_docs)) < 1 / np.arange(1, n_terms + 1)[:, None]
    )
    impacts[0, 0] = 1
    return impacts


def build_treap(impacts: np.ndarray) -> K2Treap:
    return K2Treap.from_bytes(
        K2Treap.of(*np.nonzero(impacts), impacts[impacts > 0]).to_bytes()
    )


def build_descent(
    impacts: np.ndarray, weights: np.ndarray, prior_scores: np.ndarray
) -> TopKSearch:
    queries, rows = np.nonzero(weights)
    terms = QueryTerms(queries, rows, weights[queries, rows], impacts.max(axis=1)[rows])
    return TopKSearch(
        build_treap(impacts),
        np.arange(impacts.max() + 1),
        impacts.shape[1],
        terms,
        prior_scores,
    )


@pytest.mark.parametrize("shape", [(1, 1), (1, 9), (70, 3), (33, 64)])
def test_each_node_stores_max_remaining_value_in_its_cell(shape):
    remaining = make_impact_matrix(0, *shape)
    treap = build_treap(remaining)
    cells = [(0, 0, 0, 1 << treap.height, treap.top)]
    for node, row, column, side, parent_value in cells:
        value = parent_value - treap.drops[node]
        point = (row + treap.rows[node], column + treap.columns[node])
        assert (
            remaining[point]
            == value
            == remaining[row : row + side, column : column + side].max()
            > 0
        )
        remaining[point], half = 0, side // 2
        for quadrant in (
            quadrant for quadrant in range(4) if treap.quadrants[node] >> quadrant & 1
        ):
            (child,) = treap.children(np.array([node]), np.array([1 << quadrant]))
            cells.append(
                (
                    child,
                    row + quadrant // 2 * half,
                    column + quadrant % 2 * half,
                    half,
                    value,
                )
            )
    assert not remaining.any()


@pytest.mark.parametrize("max_paths", [descent.MAX_PATHS, 16])
@pytest.mark.parametrize("shape", [(1, 1), (2, 300), (90, 5), (40, 129)])
@pytest.mark.parametrize("wanted", [1, 7])
def test_search_returns_top_k_scores_including_ties(
    monkeypatch, shape, wanted, max_paths
):
    monkeypatch.setattr(descent, "MAX_PATHS", max_paths)
    rng = np.random.default_rng(1)
    impacts = make_impact_matrix(2, *shape)
    weights = rng.integers(1, 4, (12, shape[0])) * (rng.random((12, shape[0])) < 0.3)
    prior_scores = rng.integers(0, 20, (12, wanted))
    scores = weights @ impacts
    thresholds = np.sort(np.hstack([scores, prior_scores]))[:, [-wanted]]
    assert np.array_equal(
        build_descent(impacts, weights, prior_scores).run(),
        np.where(scores >= thresholds, scores, 0),
    )


def test_cell_upper_bounds_prune_most_nodes():
    impacts = np.random.default_rng(0).integers(1, 4, (4, 4096))
    impacts[:, [77, 3000]] = 9
    search = build_descent(
        impacts, np.ones((1, 4), np.int64), np.zeros((1, 2), np.int64)
    )
    assert np.flatnonzero(search.run()).tolist() == [77, 3000]
    assert search.visited_nodes < impacts.size / 8


def test_scores_match_hand_computed_values(spark):
    # Documents of 3 and 1 terms have length norms m = 125 and 75. IDF is floor(1000 ln 2) for "a", floor(1000 ln 1.2) for "b".
    search_index = SearchIndex.build(
        documents(spark, [(1, "A-a b"), (2, "b"), (3, "?")])
    )
    items = documents(spark, [(9, "a a B unknown")]).withColumnRenamed(
        "doc_id", "item_id"
    )
    assert_rows(
        search_index.search(items),
        [(9, 1, 1, 693 * 444_444 + 182 * 285_714), (9, 2, 2, 182 * 400_000)],
    )


def test_search_matches_reference_sql_on_sample(spark, sample_dir):
    assert_rows(
        benchmark_search(spark, sample_dir), query_corpus(sample_dir, TOP_DOCUMENTS_SQL)
    )


def test_stored_multi_shard_index_handles_edge_case_queries_in_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(index, "BLOCK_BYTES", 3000)
    duplicates = [(doc_id, generate_prose(5, 30)) for doc_id in range(500, 300, -1)]
    rows = [
        *make_edge_case_documents(),
        *duplicates,
        *((doc_id, generate_prose(doc_id, 80)) for doc_id in range(100)),
    ]
    data_dir = write_corpus(
        tmp_path,
        rows,
        [*make_edge_case_documents(), (1, generate_prose(5, 8)), (2, "nowhere")],
    )
    SearchIndex.build(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        str(tmp_path / "index"),
        shard_bytes=20_000,
    )
    stored_index = SearchIndex(spark, str(tmp_path / "index"))
    assert stored_index.shards.count() > 6
    actual = stored_index.search(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    assert_rows(actual, query_corpus(data_dir, TOP_DOCUMENTS_SQL))


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])]
)
def test_returns_no_results_when_documents_or_queries_have_no_terms(
    spark, tmp_path, rows, items
):
    assert benchmark_search(spark, write_corpus(tmp_path, rows, items)).collect() == []


def test_loading_index_raises_on_interrupted_build_or_missing_file(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    docs = documents(
        spark, [(doc_id, generate_prose(doc_id, 20)) for doc_id in range(8)]
    ).repartition(2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "write_text", raise_interrupted)
        SearchIndex.build(docs, str(tmp_path / "stopped"))
    with pytest.raises(MissingTableError, match="no complete search index"):
        SearchIndex(spark, str(tmp_path / "stopped"))

    SearchIndex.build(docs, str(tmp_path / "index"))
    min(tmp_path.glob("index/part-*")).unlink()
    with pytest.raises(MissingTableError, match="instead of 8"):
        SearchIndex(spark, str(tmp_path / "index"))
