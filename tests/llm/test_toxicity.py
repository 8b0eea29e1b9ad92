"""Tests for deobfuscation and toxicity scoring. All insults and obfuscations are synthetic."""

import math
import os
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal, create_df, physical_plan, collect_rows
from tests.llm.samples import corpus, make_edge_case_rows
from trackatlas.llm import deobfuscation, queries, toxicity
from trackatlas.llm.corpus import read_corpus_table
from trackatlas.llm.deobfuscation import (
    CONTEXTS,
    SYMBOLS,
    Lattice,
    candidate_readings,
    restore,
    viterbi,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

OBFUSCATIONS = {
    "idiot": (
        "1d10t",
        "I D I O T",
        "i.d.i.o.t.",
        "idiooooot!!!",
        "!d!ot",
        "ｉｄｉｏｔ",
        "idiоt",
    ),
    "stupid": (
        "$tup1d",
        "stuuuupid",
        "st*pid",
        "s-t-u-p-i-d",
        "stu\u200bpid",
        "5 7 u p 1 d",
    ),
    "worthless": ("w0rthl355", "worthlessssss", "worthle$$", "wwoorrtthhlleess"),
    "trash": ("tr@sh", "TR4SH,", "(trash)", "t_r_a_s_h", "7r45h"),
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return toxicity.train(
        *(read_corpus_table(spark, data_dir, t) for t in ("documents", "labels"))
    )


def test_viterbi_finds_minimum_cost_path():
    costs = np.random.default_rng(0).uniform(0, 5, (1009, SYMBOLS))
    char_model = deobfuscation.CharacterModel(np.arange(CONTEXTS) % 1009, costs)
    candidates = [candidate_readings(char) for char in "ab1.*$"] + [
        candidate_readings("b", repetition=1)
    ]
    arcs = zip(*(reading for readings in candidates for reading in readings))
    lattice = Lattice(np.cumsum([0, *map(len, candidates)]), *map(np.array, arcs))

    def path_cost(path: tuple) -> float:
        total = sum(channel_cost for _, channel_cost in path)
        context = 0
        for symbol in (max(code_point - 96, 0) for code_point, _ in path if code_point):
            total += costs[context % 1009, symbol]
            context = (context * SYMBOLS + symbol) % CONTEXTS if symbol else 0
        return total

    rng = random.Random(0)
    sequences = [
        rng.choices(range(len(candidates)), k=rng.randint(1, 6)) for _ in range(60)
    ]
    is_sequence_end = np.concatenate(
        [np.arange(len(seq)) == len(seq) - 1 for seq in sequences]
    )
    decoded = iter(
        viterbi(np.concatenate(sequences), is_sequence_end, lattice, char_model)
    )
    for seq in sequences:
        decoded_path = [
            (code_point, dict(candidates[i])[code_point])
            for i, code_point in zip(seq, decoded)
        ]
        assert math.isclose(
            path_cost(decoded_path),
            min(map(path_cost, product(*(candidates[i] for i in seq)))),
        )


def test_obfuscated_words_are_restored(model):
    for word, variants in OBFUSCATIONS.items():
        restored = restore(
            pa.array([f"the {variant} was" for variant in variants]), model.characters
        )
        assert dict(zip(variants, restored.to_pylist())) == dict.fromkeys(
            variants, ["the", word, "was"]
        )


def test_plain_words_and_numbers_are_not_treated_as_obfuscated(model):
    texts = pa.array(["It was 1337, and the... THAT!! is a (été)", "", "a", "b", "c"])
    expected = [
        ["it", "was", "and", "the", "that", "is", "a", "été"],
        [],
        ["a"],
        ["b"],
        ["c"],
    ]
    assert restore(texts, model.characters).to_pylist() == expected


def test_detects_obfuscated_toxicity_at_end_of_long_document(spark, model):
    clean_text = "the and of to that " * 3000
    rows = [
        (1, clean_text),
        (2, f"{clean_text} idiot moron loser"),
        (3, f"{clean_text} 1d10t m o r o n l0$eeeer"),
    ]
    docs_df = corpus(spark, rows + make_edge_case_rows())
    scores = dict(collect_rows(toxicity.score_documents(docs_df, model)))
    assert scores[1] < toxicity.THRESHOLD < scores[2] == scores[3]
    assert (
        dict(collect_rows(toxicity.restore_documents(docs_df, model)))[3]
        == f"{clean_text}idiot moron loser"
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and "Exchange" not in physical_plan(
        filtered_df
    )
    assert_rows_equal(
        filtered_df.select("doc_id", "text"), [rows[0], *make_edge_case_rows()]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_precision_and_recall_on_held_out_documents(spark, scale):
    scale_dir = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    labels = pq.read_table(f"{scale_dir}/labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["toxic"]))
    schema = "doc_id bigint, held_out boolean, score double, predicted int"
    rows = collect_rows(queries.toxicity_scores(spark, scale_dir), schema)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for *_, score, predicted in rows
    )
    y_pred, y_true = np.array(
        [
            (row[3], label_by_id[row[0]])
            for row in rows
            if row[1] and row[0] in label_by_id
        ]
    ).T
    assert (
        y_pred @ y_true > 0.9 * y_pred.sum() and y_pred @ y_true > 0.85 * y_true.sum()
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_training_handles_edge_case_labels_and_no_toxic_examples(spark, rows):
    labels = [
        (None, 1),
        (9000, 0),
        (9003, None),
        (9100, 0),
        (9100, 0),
        (9101, 0),
        (5, 1),
    ]
    docs_df = corpus(spark, rows)
    scored_df = toxicity.score_documents(
        docs_df, toxicity.train(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    )
    assert [0 < score < 0.1 for _, score in collect_rows(scored_df)] == [True] * len(
        rows
    )
