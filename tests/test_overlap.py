import itertools
import random

import pytest

from betaloom.operators.components import connected_components
from betaloom.operators.overlap import find_index_families, find_overlapping_pairs
from betaloom.runtime import create_local_df
from tests.comparison import collect_sorted_tuples


def make_membership_df(spark, indices: dict[str, set]):
    rows = [
        (name, f"S{symbol}") for name, symbols in indices.items() for symbol in symbols
    ]
    return create_local_df(spark, rows, "index_name string, symbol string")


def make_overlapping_indices() -> dict[str, set]:
    """Generate copies, subsets and variations of a few baskets, most of which share three widely held stocks."""
    rng, indices = random.Random(0), {}
    for i in range(250):
        if indices and rng.random() < 0.75:
            sample_rate = rng.choice([0.5, 0.7, 0.9, 1])
            basket = {
                symbol
                for symbol in sorted(rng.choice(list(indices.values())))
                if rng.random() < sample_rate
            }
        else:
            basket = {0, 1, 2, *rng.sample(range(400), rng.choice([1, 3, 7, 20, 300]))}
        indices[f"I{rng.random():.4f}-{i}"] = basket | set(
            rng.sample(range(400), rng.choice([0, 0, 1, 4]))
        ) or {0}
    return indices


def reference_overlap_pairs(
    indices: dict[str, set], min_shared: int, min_jaccard: float
) -> list[tuple]:
    return [
        (name_a, name_b, len(a), len(b), len(a & b), len(a & b) / len(a | b))
        for (name_a, a), (name_b, b) in itertools.combinations(
            sorted(indices.items()), 2
        )
        if len(a & b) >= min_shared and len(a & b) / len(a | b) >= min_jaccard
    ]


@pytest.mark.parametrize(("min_shared", "min_jaccard"), [(5, 0.5), (1, 0.8), (3, 0.3)])
def test_overlapping_pairs_match_brute_force(spark, min_shared, min_jaccard):
    indices = make_overlapping_indices()
    actual = collect_sorted_tuples(
        find_overlapping_pairs(
            make_membership_df(spark, indices), min_shared, min_jaccard
        )
    )
    assert actual == reference_overlap_pairs(indices, min_shared, min_jaccard)


@pytest.mark.parametrize("crowd_size", [1000, 10])
def test_families_are_transitive_closure_of_overlapping_pairs(spark, crowd_size):
    indices = make_overlapping_indices()
    families = {name: {name} for name in indices}
    for a, b, *_ in reference_overlap_pairs(indices, 5, 0.5):
        merged = families[a] | families[b]
        families |= dict.fromkeys(merged, merged)
    actual = collect_sorted_tuples(
        find_index_families(make_membership_df(spark, indices), crowd_size=crowd_size)
    )
    assert actual == sorted(
        (name, min(members), len(members)) for name, members in families.items()
    )


def test_long_chain_forms_one_connected_component(spark):
    edges = (
        spark.range(600).filter("id != 299").selectExpr("string(id)", "string(id + 1)")
    )
    sizes = connected_components(edges).groupBy("component").count()
    assert collect_sorted_tuples(sizes, "count") == [(300,), (301,)]
