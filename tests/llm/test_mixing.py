"""Test weighted fair queueing: targets match a reference allocation and every prefix is fair."""

import random
from collections import Counter
from itertools import accumulate, cycle

import pytest

from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.samples import (
    corpus,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from trackatlas.llm import queries
from trackatlas.llm.mixing import mix_documents, plan_mix

MAX_DOC_WORDS = 40
SOURCES = ["hot"] * 20 + ["Z", "a", "é", None] * 5 + ["", "scarce"]
ROWS = [
    *(
        (
            n,
            generate_text(n, 1 + n % MAX_DOC_WORDS),
            None,
            random.Random(n).choice(SOURCES),
        )
        for n in range(600)
    ),
    *(
        (*row, None, "a")
        for row in make_edge_case_rows()
        if len(split_on_whitespace(row[1])) <= MAX_DOC_WORDS
    ),
    (700, None, None, "wordless"),
]


def reference_source_targets(sizes: Counter, weights: dict, budget: float) -> dict:
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        name for name in sizes if weights.get(name)
    }
    while uncapped:
        remaining = budget - sum(
            targets[name] for name in sizes if name not in uncapped
        )
        targets |= {
            name: remaining * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        if not (
            over_cap := {name for name in uncapped if targets[name] > 3 * sizes[name]}
        ):
            break
        targets |= {name: 3.0 * sizes[name] for name in over_cap}
        uncapped -= over_cap
    return targets


def assert_valid_plan(
    plan: list[tuple], weights: dict | None = None, budget_ratio: float = 1.0
) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for _, size, _, _, sampled_words, source, *_ in plan:
        sizes[source] += size
        sampled_sizes[source] += sampled_words
        assert sampled_words in (0, size, 2 * size, 3 * size)
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = weights or dict(zip(sorted_sources, cycle((1, 2, 3))))
    targets = reference_source_targets(sizes, weights, budget_ratio * sizes.total())
    assert all(
        row[2:4] == (sizes[row[5]], pytest.approx(targets[row[5]])) for row in plan
    )
    max_doc_size = max(row[1] for row in plan)
    assert -max_doc_size < sampled_sizes.total() - sum(targets.values()) <= 1e-6
    assert all(
        -max_doc_size < sampled_sizes[name] - targets[name] < 3 * max_doc_size
        for name in sizes
    )


@pytest.fixture(scope="module")
def plan(spark) -> list[tuple]:
    return collect_rows(plan_mix(corpus(spark, ROWS), (1, 2, 3)))


def test_plan_is_valid_for_sample_corpus(spark, data_dir):
    schema = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    assert_valid_plan(
        collect_rows(queries.source_mix(spark, data_dir), f"{schema}, source string")
    )


def test_plan_handles_edge_case_rows_and_exhausted_sources(plan):
    assert_valid_plan(plan)
    assert Counter(row[:2] for row in plan) == Counter(
        (n, len(split_on_whitespace(t))) for n, t, *_ in ROWS
    )
    assert any(0 < target == 3 * source_size for _, _, source_size, target, *_ in plan)


def test_offsets_are_contiguous_and_every_prefix_respects_weights(plan):
    mix = sorted(
        (offset, size, source)
        for _, size, *_, source, offsets in plan
        for offset in offsets
    )
    assert [offset for offset, *_ in mix] == [
        0,
        *accumulate(size for _, size, _ in mix[:-1]),
    ]
    cumulative_words = Counter()
    for _, size, source in mix:
        cumulative_words[source] += size
        assert (
            abs(cumulative_words["hot"] / 1 - cumulative_words["Z"] / 2)
            <= MAX_DOC_WORDS
        )


def test_plan_is_independent_of_row_order_and_partitioning(spark, no_broadcasts, plan):
    assert_rows_equal(
        plan_mix(corpus(spark, ROWS[::-1]).repartition(7), (1, 2, 3)), plan
    )


@pytest.mark.parametrize("share", [0.25, 50.0])
def test_plan_supports_named_weights_and_custom_budgets(spark, share):
    weights = {"hot": 0.7, None: 0.2, "scarce": 0.1, "absent": 5}
    assert_valid_plan(
        collect_rows(plan_mix(corpus(spark, ROWS), weights, share)), weights, share
    )


def test_mix_documents_matches_plan(spark, plan):
    docs = corpus(spark, ROWS)
    mixed_df = mix_documents(docs, (1, 2, 3))
    assert mixed_df.dtypes == docs.dtypes
    actual = Counter(
        (n, len(split_on_whitespace(text)))
        for n, text in collect_rows(mixed_df.select("doc_id", "text"))
    )
    assert actual == Counter(row[:2] for row in plan for _ in row[-1])


def test_handles_empty_or_blank_corpus(spark):
    assert_rows_equal(plan_mix(corpus(spark, []), (1,)), [])
    assert_rows_equal(
        plan_mix(corpus(spark, [(1, None)]), (1,)), [(1, 0, 0, 0.0, 0, None, [])]
    )
