import random
from itertools import combinations

import numpy as np
import pytest

from betaloom.llm import near_duplicates
from betaloom.llm.batches import splitmix64
from betaloom.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    group_near_duplicates,
)
from betaloom.llm.queries import near_duplicate_report
from betaloom.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from betaloom.llm.superminhash import (
    EMPTY_SLOT,
    SPLITMIX_INCREMENT,
    compute_band_keys,
    compute_signatures,
)
from betaloom.llm.union_find import merge_forests
from tests.llm.corpus_cases import (
    assert_rows,
    documents,
    make_edge_case_documents,
    generate_prose,
    write_corpus,
)
from tests.llm.duckdb_corpus import query_corpus


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def reference_connected_components(texts, shingle_size):
    shingle_sets = [
        set(zip(*(text.split()[offset:] for offset in range(shingle_size))))
        for text in texts
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if labels[i] != labels[j] and 5 * len(left & right) >= 4 * len(left | right):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


def reference_signature(elements, n_slots):
    """Compute a SuperMinHash signature without early stopping."""
    signature = [EMPTY_SLOT] * n_slots
    for element in elements.tolist():
        permutation = list(range(n_slots))
        hashes = splitmix64(
            np.array(
                [
                    (element + (rank + 1) * SPLITMIX_INCREMENT) % 2**64
                    for rank in range(n_slots)
                ],
                np.uint64,
            )
        )
        for rank, hash_value in enumerate(hashes.tolist()):
            swap_index = rank + ((hash_value >> 32) * (n_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | hash_value & 0xFFFFFFFF
            )
    return signature


def test_early_stopping_preserves_signatures():
    sets = [
        np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
        for size in (500, 1, 0, 2, 9, 60)
    ]
    actual = compute_signatures(
        np.concatenate(sets), np.array([len(elements) for elements in sets]), 24
    )
    assert actual.tolist() == [reference_signature(elements, 24) for elements in sets]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(0, 2**64, (600, 40), np.uint64)
    left, right = (
        compute_signatures(subsets.ravel(), np.full(600, 30), 128)
        for subsets in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.006)
        and estimates.var() < 0.7 * 0.25 / 128
    )


def test_report_matches_duckdb_on_thresholds_chains_and_edge_cases(
    spark, tmp_path, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(0)
    texts = [
        make_numbered_words("a", 0, 11),
        make_numbered_words("a", 0, 9),
        make_numbered_words("b", 0, 101),
        make_numbered_words("b", 0, 80),
    ]
    texts += ["X", "x x", "X  x\tx", "É é", "é é", None, ""]
    texts += [make_numbered_words("c", 8 * step, 8 * step + 100) for step in range(25)]
    texts += [
        apply_random_edits(generate_prose(9, 100), rng.randint(0, 9), rng)
        for _ in range(80)
    ]
    texts += [
        f"{generate_prose(10, 80)} {generate_prose(100 + i, rng.randint(5, 30))}"
        for i in range(80)
    ]
    rng.shuffle(texts)
    data_dir = write_corpus(tmp_path, [*enumerate(texts), *make_edge_case_documents()])
    assert_rows(
        near_duplicate_report(spark, data_dir),
        query_corpus(data_dir, NEAR_DUPLICATE_GROUPS_SQL),
    )


def test_report_matches_duckdb_on_sample(spark, sample_dir):
    assert_rows(
        near_duplicate_report(spark, sample_dir),
        query_corpus(sample_dir, NEAR_DUPLICATE_GROUPS_SQL),
    )


def test_skewed_bucket_keeps_all_edges_without_pairwise_expansion(spark, monkeypatch):
    config = Similarity(1, bands=1, band_slots=1)
    candidate_counts = []
    original_links = near_duplicates._links

    def links_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_links(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 2000)
    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    texts = [
        f"{make_numbered_words('t', 0, 60)} {make_numbered_words(f'u{i // 2 if i < 60 else i}-', 0, 20)} v{i}"
        for i in range(400)
    ]
    shingle_sets = config.hashed_shingles([text.encode() for text in texts])
    buckets = compute_band_keys(
        compute_signatures(np.concatenate(shingle_sets), np.full(400, 81), 1), 1
    ).ravel()

    grouped_df = group_near_duplicates(documents(spark, list(enumerate(texts))), config)
    expected = [
        (i, i - 1 if i % 2 and i < 60 and buckets[i] == buckets[i - 1] else i)
        for i in range(400)
    ]
    assert_rows(grouped_df.select("doc_id", "component_id"), expected)
    assert candidate_counts[0] <= 400 and candidate_counts[1] <= 60


@pytest.mark.parametrize("bridged", [False, True])
def test_prunes_comparisons_between_large_groups_just_below_threshold(
    spark, monkeypatch, bridged
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 5000)
    config = Similarity(1)
    bridge_suffix = make_numbered_words("x", 0, 20)

    def make_member_text(group, suffix):
        return f"{make_numbered_words('t', 0, 87)} {make_numbered_words(f'g{group}-', 0, 12)} {suffix}"

    members = [
        (group, make_member_text(group, f"own{group}-{i}"))
        for group in (1, 2)
        for i in range(100)
    ]
    members += [
        (1, make_member_text(1, bridge_suffix)),
        (2, make_member_text(2, bridge_suffix)),
    ] * bridged
    members += [
        (2, make_member_text(2, make_numbered_words("y", 0, 20))),
        (3, make_member_text(2, make_numbered_words("y", 0, 40))),
    ]
    nodes_df = spark.createDataFrame(
        [
            (1, node, len(text.split()), group, group != 1, text.encode())
            for node, (group, text) in enumerate(members)
        ],
        "circle bigint, node bigint, n_shingles bigint, group bigint, ask boolean, text binary",
    )
    texts_df = nodes_df.select("node", "text")
    candidates_df = near_duplicates._prune_by_overlap(
        nodes_df.drop("text"), texts_df, config
    )
    assert candidates_df.where("ask").count() == 1 + 2 * bridged
    roots = dict(
        merge_forests(near_duplicates._links(candidates_df, texts_df, config)).collect()
    )
    assert roots == (
        dict.fromkeys([1, 2, 3], 1) if bridged else dict.fromkeys([2, 3], 2)
    )


def test_templated_documents_share_one_candidate_cluster_and_keep_all_edges(
    spark, monkeypatch
):
    rng = random.Random(1)
    config = Similarity(2)
    captured_candidates = []
    original_links = near_duplicates._links
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 30_000)
    monkeypatch.setattr(
        near_duplicates,
        "_links",
        lambda *args: captured_candidates.append(args[0].toPandas())
        or original_links(*args),
    )
    texts = [
        " ".join(f"w{i}" if i % 8 else f"s{i}-{rng.randrange(10)}" for i in range(200))
        for _ in range(400)
    ]
    texts += [apply_random_edits(text, 10, rng) for text in texts[-20:]]
    grouped_df = group_near_duplicates(documents(spark, list(enumerate(texts))), config)
    assert_rows(
        grouped_df.select("doc_id", "component_id"),
        reference_connected_components(texts, 2),
    )
    assert len(captured_candidates[-1]) < 1.1 * len(texts)


def test_components_match_reference_with_five_word_shingles(spark):
    rng = random.Random(2)
    texts = [
        apply_random_edits(
            generate_prose(i % 12, 30 + 25 * (i % 12)), rng.randint(0, 5), rng
        )
        for i in range(240)
    ]
    grouped_df = group_near_duplicates(documents(spark, list(enumerate(texts))))
    assert_rows(
        grouped_df.select("doc_id", "component_id"),
        reference_connected_components(texts, 5),
    )


def test_merge_forests_handles_long_chains(spark):
    edges_df = (
        spark.range(1, 400)
        .where("id != 250")
        .selectExpr("id AS node", "id - 1 AS root")
    )
    components = (
        merge_forests(edges_df, task_links=30)
        .toPandas()
        .groupby("root")
        .node.agg(["min", "max", "count"])
    )
    assert sorted(map(tuple, components.to_numpy())) == [(0, 249, 250), (250, 399, 150)]


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_prose(1, 200)
    expected_rows = [
        (1, text),
        (4, generate_prose(2, 50)),
        (4, generate_prose(3, 50)),
        (None, generate_prose(4, 50)),
        (5, None),
        (6, ""),
        (6, ""),
    ]
    duplicate_rows = [
        (1, text),
        (2, text.upper().lower() + " more"),
        (None, text),
        (9, generate_prose(2, 50)),
    ]
    assert_rows(
        drop_near_duplicates(documents(spark, duplicate_rows + expected_rows)),
        documents(spark, expected_rows).collect(),
    )
