"""Test similarity classes against a brute-force pairwise comparison of documents."""

import random

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, create_df, collect_rows
from tests.llm.samples import (
    corpus,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from trackatlas.llm import jaccard_join, lsh_forest, queries
from trackatlas.llm.components import component_roots
from trackatlas.llm.jaccard_join import drop_near_duplicates, similarity_classes

COLUMNS = ("doc_id", "class_id", "n_links", "class_size")


def brute_force_similarity_classes(rows: list[tuple]) -> list[tuple]:
    tokenized = [split_on_whitespace(text) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    degrees = [0] * len(rows)
    classes = [{i} for i in range(len(rows))]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if left and 9 * len(left & right) >= 4 * (len(left) + len(right)):
                degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
                for member in (merged := classes[i] | classes[j]):
                    classes[member] = merged
    class_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in classes
    ]
    return list(zip((row[0] for row in rows), class_ids, degrees, map(len, classes)))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def crowded_rows() -> list[tuple]:
    """Build large near- and exact-duplicate clusters, a long chain, and pairs at the threshold."""
    rng = random.Random(0)
    base_words = generate_text(2, 400).split()
    texts = [
        apply_random_edits(generate_text(0, 100), rng.randrange(3), rng)
        for _ in range(90)
    ]
    texts += [
        apply_random_edits(" ".join(base_words[start : start + 200]), 1, rng)
        for start in (0, 14, 40) * 40
    ]
    texts += [generate_text(1, 30)] * 60
    texts += [" ".join(base_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        generate_text(seed, size) for seed in range(10, 40) for size in (43, 44, 54)
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, 20)}" for seed in range(50, 80)
    ]
    texts += ["a b", "a\nb", "b a"]
    return list(zip(rng.sample(range(5000), len(texts)), texts)) + make_edge_case_rows()


def test_matches_brute_force_on_sample_corpus(spark, data_dir, documents):
    expected = brute_force_similarity_classes(
        [(row["doc_id"], row["text"]) for row in documents]
    )
    assert_rows_equal(queries.near_copies(spark, data_dir).select(*COLUMNS), expected)


def test_tiling_large_clusters_preserves_all_similar_pairs(
    spark, no_broadcasts, crowded_rows
):
    classes_df = similarity_classes(
        corpus(spark, crowded_rows), part_leaves=16, part_shingles=3000
    )
    assert_rows_equal(
        classes_df.select(*COLUMNS), brute_force_similarity_classes(crowded_rows)
    )


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(jaccard_join, "_similarities", fail_if_called)
    rng = random.Random(1)
    rows = [
        (doc_id, apply_random_edits(generate_text(0, 150), 1, rng))
        for doc_id in range(3000)
    ]
    classes_df = similarity_classes(corpus(spark, rows)).select(*COLUMNS)
    assert_rows_equal(classes_df, [(doc_id, 0, 2999, 3000) for doc_id in range(3000)])


def test_drop_near_duplicates_keeps_one_row_per_class_and_preserves_schema(spark):
    text = generate_text(0, 200)
    rows = [
        (3, text),
        (3, text),
        (5, f"{text} more"),
        (None, text),
        (7, None),
        (8, generate_text(1, 50)),
    ]
    docs = corpus(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(deduped_df.select("doc_id", "text"), [rows[0], *rows[-2:]])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_or_blank_corpus(spark, rows):
    assert_rows_equal(
        similarity_classes(corpus(spark, rows)).select(*COLUMNS),
        brute_force_similarity_classes(rows),
    )


def test_prefixes_shorten_until_target_recall_and_stay_longer_for_dense_trees():
    depths = lsh_forest.choose_prefix_lengths(range(32), threshold=0.8, recall=0.999)
    assert depths == sorted(depths) and depths[0] + 1 == depths[-1]
    previous_depths = [*depths[1:], depths[-1]]
    assert (
        lsh_forest.recall_at(previous_depths, 0.8)
        < 0.999
        <= lsh_forest.recall_at(depths, 0.8)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        lsh_forest.choose_prefix_lengths([0], threshold=0.5, recall=0.9)


def test_prefix_collision_rate_matches_theoretical_recall():
    shingle_hashes = np.random.default_rng(0).integers(0, 2**64, (3000, 100), np.uint64)
    sides = (shingle_hashes[:, :90].ravel(), shingle_hashes[:, 10:].ravel())
    forest = lsh_forest.LSHForest(shingle_words=5, trees=4, threshold=0.8, recall=0.5)
    left_labels, right_labels = (
        np.array(forest.labels(side, np.arange(3001) * 90).tolist()) for side in sides
    )
    collision_rate = (left_labels >> 16 == right_labels >> 16).any(axis=1).mean()
    assert collision_rate == pytest.approx(
        lsh_forest.recall_at([6] * 4, 0.8), abs=0.025
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    roots = dict(
        collect_rows(component_roots(create_df(spark, "a bigint, b bigint", edges)))
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(range(101, 200), 100)
