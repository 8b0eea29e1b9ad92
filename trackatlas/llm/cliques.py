"""Verify that a group of near-duplicates forms a clique without pairwise comparisons.

Take any *pivot* set of ``p`` shingles. If one text lacks ``m`` of them and has ``e`` others, and a
second lacks ``n`` and has ``f`` others, their similarity is at least ``(p - m - n) / (p + e + f)``.
Any two texts with ``m + t * e <= (1 - t) * p / 2`` therefore meet the similarity threshold ``t``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, get, min_by, size

from trackatlas.llm import ragged
from trackatlas.llm.corpus import map_texts
from trackatlas.llm.lsh_forest import LSHForest
from trackatlas.operators.joins import lookup_join
from trackatlas.sources.scratch import checkpoint

# The leaves of each ``home`` are hashed into this many slots, and one is sampled per slot. If more
# than half the slots are filled, the group gets a pivot: the shingles found in most of its samples.
MAX_PIVOT_SAMPLES = 15


def clique_radius(threshold: float) -> float:
    """Return the maximum Jaccard distance between a clique member and its pivot."""
    return (1 - threshold) / (2 * threshold)


def _select_pivots(leaves: DataFrame, forest: LSHForest) -> DataFrame:
    def compute_pivots(batch: pa.RecordBatch) -> list:
        pivots = []
        for sample_texts in batch["voters"]:
            shingles, offsets = forest.shingles(sample_texts.values)
            shingle_sets = [
                np.unique(text_shingles)
                for text_shingles in np.split(shingles, offsets[1:-1])
            ]
            shingles, counts = np.unique(
                np.concatenate(shingle_sets), return_counts=True
            )
            pivots.append(
                shingles[counts >= min(counts.max(), len(shingle_sets) // 2 + 1)]
            )
        shingles, offsets = np.concatenate(pivots), ragged.sizes_to_offsets(
            list(map(len, pivots))
        )
        pivots = ragged.to_list_array(shingles.view(np.int64), offsets)
        return [batch["home"], pivots, forest.labels(shingles, offsets)]

    slots = leaves.groupBy("home", expr(f"pmod(xxhash64(leaf), {MAX_PIVOT_SAMPLES})"))
    samples = slots.agg(min_by("text", "leaf").alias("text"))
    groups = samples.groupBy("home").agg(collect_list("text").alias("voters"))
    large_groups = groups.where(size("voters") > MAX_PIVOT_SAMPLES / 2).withColumn(
        "text", get("voters", 0)
    )
    return map_texts(
        large_groups,
        compute_pivots,
        "home bigint, pivot array<bigint>, labels array<bigint>",
    )


def find_cliques(leaves: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the leaves close enough to the pivot of their ``home``, with the pivot's ``labels``.

    ``leaves`` needs ``leaf``, ``home`` and ``text`` columns. Each text is compared with one pivot.
    """

    def filter_clique_members(batch: pa.RecordBatch) -> list:
        shingles, offsets = forest.shingles(batch["text"])
        is_member = []
        for text_shingles, pivot in zip(
            np.split(shingles.view(np.int64), offsets[1:-1]), batch["pivot"]
        ):
            text_shingles = np.unique(text_shingles)
            pivot = pivot.values.to_numpy()
            overlap = len(np.intersect1d(text_shingles, pivot, assume_unique=True))
            weighted_diff = (
                len(pivot) - overlap + forest.threshold * (len(text_shingles) - overlap)
            )
            is_member.append(
                2 * weighted_diff + 1e-6 < (1 - forest.threshold) * len(pivot)
            )
        return batch.select(["leaf", "home", "labels"]).filter(is_member).columns

    texts = leaves.select("leaf", "home", "text")
    size_expr = "64 + 8 * (size(pivot) + size(labels))"
    with_pivots = lookup_join(
        texts, _select_pivots(texts, forest), ["home"], fact_bytes=size_expr
    )
    return checkpoint(
        map_texts(
            with_pivots,
            filter_clique_members,
            "leaf bigint, home bigint, labels array<bigint>",
        )
    )
