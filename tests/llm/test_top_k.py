"""Tests for top-k inner product search against brute-force pairwise scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tests.helpers import assert_rows_equal, create_df, collect_rows
from trackatlas.llm.cover_tree import EXPANSION_BASE, DualTreeSearch, build_tree
from trackatlas.llm.top_k import plan_probes, quantize_embedding, top_inner_products

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries: list[tuple], data: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in {(vec_id, tuple(vector)) for vec_id, vector in queries}:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in data
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return results


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centers = rng.integers(-200, 200, (40, 12))
    return centers[rng.integers(0, 40, count)] + rng.integers(-3, 4, (count, 12))


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = build_tree(np.arange(600), make_clustered_vectors(600), leaf_size=4)
    assert sorted(tree.ids) == list(range(600))
    for node, radius in enumerate(tree.radius):
        node_vectors = tree.vectors[tree.rows(node)]
        children = tree.children([node])
        assert np.linalg.norm(node_vectors - node_vectors[0], axis=1).max() <= radius
        if len(children):
            assert tree.start[children[0]] == tree.start[node]
            assert tree.size[children].sum() == len(node_vectors)
            assert tree.radius[children[:-1]].max() <= radius / EXPANSION_BASE
            centers = tree.vectors[tree.start[children]]
            distances = np.linalg.norm(centers[:, None] - centers, axis=2)
            assert (
                distances[np.triu_indices(len(children), 1)].min()
                > radius / EXPANSION_BASE
            )


def test_clusters_are_pruned_without_changing_the_result():
    vectors = make_clustered_vectors(8000)
    ids = np.arange(8000)
    query_tree = build_tree(ids[::20], vectors[::20], leaf_size=4)
    search = DualTreeSearch(query_tree, build_tree(ids, vectors, leaf_size=16), k=10)
    scores = query_tree.vectors @ vectors.T
    scores[np.arange(400), query_tree.ids] = -(2**40)
    assert np.array_equal(search.ids, np.argsort(-scores, kind="stable")[:, :10])
    assert search.scored < scores.size / 5


def test_probe_plan_skips_most_blocks_of_clustered_data(spark):
    data = list(enumerate(make_clustered_vectors(4000).tolist()))
    vectors_df = create_df(spark, VECTORS_SCHEMA, data)
    search_args = (vectors_df.where("vec_id % 40 = 0"), vectors_df, 5, 12 * 100, 8)
    probes_df, index = plan_probes(*search_args)
    probe_counts = [
        index.parts[cells].sum() for (cells,) in collect_rows(probes_df.select("cells"))
    ]
    assert np.mean(probe_counts) < index.parts.sum() / 5
    assert_rows_equal(
        top_inner_products(*search_args), brute_force_top_k(data[::40], data, 5)
    )


def test_splits_duplicate_rows_across_blocks_and_allows_duplicate_query_ids(spark):
    data = [(1, [3, 3])] * 400 + [(2, [-5, 1]), (3, [1, -7])]
    queries = [(9, [-4, 0]), (9, [0, -4]), (9, [2, 2, 2])]
    search_args = (
        create_df(spark, VECTORS_SCHEMA, queries),
        create_df(spark, VECTORS_SCHEMA, data),
        2,
        2 * 40,
        8,
    )
    assert plan_probes(*search_args)[1].trees.agg(F.max(size("ids"))).first()[0] < 80
    assert_rows_equal(
        top_inner_products(*search_args), brute_force_top_k(queries, data, 2)
    )


@pytest.mark.parametrize("block_components", [600, 1 << 20])
def test_handles_ties_and_edge_case_vectors_across_block_sizes(spark, block_components):
    rng = np.random.default_rng(2)
    data = list(enumerate(rng.integers(-2, 3, (300, 4)).tolist()))
    data += [(1000 + n, [2, 2, 2, 2]) for n in range(150)]
    data += [
        (5, [1, 1, 1, 9]),
        (5, [1, 1, 1, 9]),
        (-10, []),
        (-15, [0] * 4),
        (-20, [1] * 7),
    ]
    data += [(2000, [2**30 + 1, 3]), (2001, [2**30 + 1, 2]), (2002, [2**30 + 1, 4])]
    invalid_rows = [
        (None, [9] * 4),
        (3000, None),
        (3005, [9, None, 9, 9]),
        (3010, [2**40]),
    ]
    vectors_df = create_df(spark, VECTORS_SCHEMA, data + invalid_rows).selectExpr(
        "*", "1 AS block", "2 AS score"
    )
    result_df = top_inner_products(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, 7, block_components, 8
    )
    assert_rows_equal(
        result_df, brute_force_top_k([row for row in data if row[0] % 5 == 0], data, 7)
    )


@pytest.mark.parametrize("data", [[], [(0, [1])], [(0, [1]), (1, [-2])]])
def test_fewer_than_k_vectors(spark, data):
    vectors_df = create_df(spark, VECTORS_SCHEMA, data)
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, 20),
        brute_force_top_k(data, data, 20),
    )


def test_quantization_rounds_down_and_maps_invalid_values_to_null(spark):
    values = [0.02, -0.001, None, float("nan"), float("-inf"), 1e30]
    quantized_df = create_df(spark, "e array<float>", [(values,)]).select(
        quantize_embedding(col("e"), 64)
    )
    assert collect_rows(quantized_df) == [([1, -1, None, None, None, None],)]
