"""Self-join a corpus on the Jaccard similarity of word shingles, using an LSH forest.

1. Deduplicate identical texts into one weighted ``leaf``, with a MinHash label in every tree.
2. Shorten the label prefixes until the target recall is reached. A leaf's ``home`` is the smallest
   leaf id with which it shares a trie node, so near-duplicates usually have the same ``home``.
3. Replace leaves that are provably all linked (see ``cliques``) with one representative (``agent``).
4. Sort and scan the tries for candidate pairs. Both sides of a pair go to the candidate group
   (``meeting``) of the smaller ``home``, so a text is shuffled a few times rather than once per pair.
5. Verify each candidate group with exact similarities, and emit link counts and a spanning forest.

Oversized nodes and candidate groups are split into parts, and each pair of parts forms a *tile*
processed by one task. No step emits pairs or holds more than one tile, and no candidate is dropped
because of skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
)

from trackatlas.functions.lattice import find_component_minima
from trackatlas.llm import cliques, lsh_forest, ragged
from trackatlas.llm.components import component_roots
from trackatlas.llm.corpus import (
    arrow_schema,
    document_key,
    keep_documents,
    map_texts,
    materialize,
    text_digest,
)
from trackatlas.llm.lsh_forest import LSHForest
from trackatlas.operators.joins import lookup_join
from trackatlas.session import get_task_count
from trackatlas.sources.scratch import checkpoint_with_metrics

# Part sizes for splitting oversized trie nodes (in leaves) and candidate groups (in shingles).
MAX_PARTITION_LEAVES = 2048
MAX_PARTITION_SHINGLES = 1 << 18

# Minimum weight of a text in shingles, which limits the texts per part of a candidate group.
MIN_SHINGLES = 256

# Maximum number of cells of the text-by-shingle incidence matrix that a task builds at a time.
MATRIX_CELLS = 1 << 22

# Fraction of the false negative budget (1 - recall) allocated to the full-signature filter.
SIGNATURE_FALSE_NEGATIVE_RATE = 0.01

_CANDIDATE_SCHEMA = "agent bigint, meeting bigint, is_host boolean"
_LINKS_SCHEMA = "leaf bigint, linked bigint, root bigint"


def _compute_signatures(docs: pa.RecordBatch, forest: LSHForest) -> list:
    shingles, offsets = forest.shingles(docs["text"])
    return [
        docs["doc_id"],
        docs["text_sha256"],
        np.diff(offsets),
        forest.labels(shingles, offsets),
    ]


def _replicate_to_tiles(
    rows: DataFrame, group_keys: Sequence[str], part: str, other_parts: str
) -> DataFrame:
    """Replicate each row to the tiles pairing ``part`` with ``other_parts`` (both SQL expressions)."""
    replicated = rows.selectExpr(
        "*", f"{part} AS part", f"explode({other_parts}) AS other"
    )
    tile_columns = {"low": least("part", "other"), "high": greatest("part", "other")}
    # Assign a group's tiles to tasks round-robin, starting from a hashed offset.
    num_tasks = get_task_count(rows.sparkSession)
    task_id = pmod(
        F.hash(*group_keys) + expr("high * (high + 1) div 2 + low"), lit(num_tasks)
    )
    tiled = (
        replicated.withColumns(tile_columns)
        .drop("other")
        .withColumn("task", task_id.cast("int"))
    )
    return tiled.repartitionById(num_tasks, "task")


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to group boundaries, and yield each with its group offsets."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(
            ragged.run_start_mask(*(rows[key].to_numpy() for key in keys))
        )
        if len(group_starts) > 1:
            yield rows[: group_starts[-1]], group_starts
        pending = [rows[group_starts[-1] :]] if len(group_starts) else []
    for rows in pending:
        yield rows, np.array([0, rows.num_rows])


def _explode_tree_prefixes(leaves: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Return one row per ``leaf`` and ``tree``, with the ``prefix`` that identifies its trie node."""
    shifts = ", ".join(str(8 * (lsh_forest.DIGITS - depth)) for depth in depths)
    tree_labels = leaves.select("leaf", posexplode("labels").alias("tree", "label"))
    return tree_labels.selectExpr(
        "leaf", "tree", f"label >> array({shifts})[tree] AS prefix"
    )


def _shared_nodes(prefixes: DataFrame) -> DataFrame:
    nodes = prefixes.groupBy("tree", "prefix").agg(
        expr("count(*) size"), expr("min(leaf) least")
    )
    return nodes.where("size > 1")


def _stopping_nodes(leaves: DataFrame, forest: LSHForest) -> DataFrame:
    """Join each leaf to its shared trie nodes at the prefix lengths that reach the target recall."""
    _, trees, threshold, recall = forest
    recall += (1 - recall) * SIGNATURE_FALSE_NEGATIVE_RATE
    min_depth = min(lsh_forest.choose_prefix_lengths([0] * trees, threshold, recall))
    shallow_nodes = materialize(
        _shared_nodes(_explode_tree_prefixes(leaves, [min_depth] * trees)), "trie-nodes"
    )
    pairs_by_tree = dict(
        shallow_nodes.groupBy("tree")
        .agg(expr("sum(double(size) * (size - 1))"))
        .collect()
    )
    pair_counts = [pairs_by_tree.get(tree, 0) for tree in range(trees)]
    depths = lsh_forest.choose_prefix_lengths(pair_counts, threshold, recall)

    prefixes = _explode_tree_prefixes(leaves, depths)
    is_deeper = col("tree").isin(
        [tree for tree in range(trees) if depths[tree] > min_depth]
    )
    nodes = shallow_nodes.where(~is_deeper).unionByName(
        _shared_nodes(prefixes.where(is_deeper))
    )
    # With both sides read from tables, adaptive query execution can split skewed join partitions.
    return prefixes.join(materialize(nodes, "trie-nodes"), ["tree", "prefix"])


def _find_candidate_leaves(
    docs: DataFrame, leaves: DataFrame, leaf_nodes: DataFrame
) -> DataFrame:
    """Return the leaves that share a trie node, with their ``nodes``, ``home`` and ``text``."""
    nodes = collect_list(struct("tree", "prefix")).alias("nodes")
    candidates = (
        leaf_nodes.groupBy("leaf")
        .agg(F.min("least").alias("home"), nodes)
        .join(leaves, "leaf")
    )
    texts = docs.select(document_key(text_digest()).alias("document"), "text")
    with_text = candidates.withColumn(
        "document", document_key(col("text_sha256"))
    ).join(texts, "document")
    return materialize(
        with_text.dropDuplicates(["document"]).drop("document"), "suspects"
    )


def _with_representatives(candidates: DataFrame, forest: LSHForest) -> DataFrame:
    """Add ``agent``, the id that represents a leaf in the tries: its own or its clique's.

    A clique representative has a negative id and its pivot's labels, and is its own ``home``.
    """
    members = cliques.find_cliques(candidates, forest)
    representatives = members.selectExpr(
        "leaf", "-1 - home AS envoy", "labels AS pivot_labels"
    )
    overrides = {"agent": ("envoy", "leaf"), "home": ("envoy", "home")}
    overrides["labels"] = ("pivot_labels", "labels")
    joined = candidates.drop("text").join(representatives, "leaf", "left")
    joined = joined.withColumns(
        {name: coalesce(*sources) for name, sources in overrides.items()}
    )
    return materialize(
        joined.select("leaf", "copies", "shingles", "nodes", *overrides), "agents"
    )


def _assign_candidate_groups(
    representatives: DataFrame, forest: LSHForest, part_leaves: int
) -> DataFrame:
    """Return the candidate groups (``meeting``) that each representative is assigned to."""
    tile_keys = ["tree", "prefix", "low", "high"]
    schema = arrow_schema(_CANDIDATE_SCHEMA)
    members = representatives.select("agent", "home", "labels", inline("nodes"))
    members = members.where("agent >= 0").unionByName(
        members.where("agent < 0").distinct()
    )
    part_counts = members.groupBy(*tile_keys[:2]).agg(
        ceil(count("*") / part_leaves).alias("parts")
    )
    with_parts = lookup_join(
        members, part_counts.where("parts > 1"), tile_keys[:2], "left"
    ).fillna(1, "parts")
    tiled = _replicate_to_tiles(
        with_parts,
        tile_keys[:2],
        "pmod(xxhash64(agent), parts)",
        "sequence(0L, parts - 1)",
    )
    tries = tiled.sortWithinPartitions(*tile_keys, expr("labels[tree]"))

    num_digits = forest.trees * lsh_forest.DIGITS
    max_miss_rate = (1 - forest.recall) * SIGNATURE_FALSE_NEGATIVE_RATE
    cutoffs = (
        forest.threshold - cliques.clique_radius(forest.threshold) * np.arange(3)
    ).clip(0)
    min_matches = np.array(
        [
            lsh_forest.min_matching_digits(num_digits, cutoff, max_miss_rate)
            for cutoff in cutoffs
        ]
    )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in _rebatch_by_group(batches, tile_keys):
            home_ids = rows["home"].to_numpy()
            labels = rows["labels"].flatten().to_numpy().reshape(rows.num_rows, -1)
            row_indices, group_ids = lsh_forest.walk_tries(
                ragged.parent_indices(offsets), home_ids, labels, min_matches
            )
            columns = [
                rows["agent"].take(row_indices),
                group_ids,
                home_ids[row_indices] == group_ids,
            ]
            yield pa.record_batch(columns, schema=schema)

    return tries.mapInArrow(find_candidates, _CANDIDATE_SCHEMA).distinct()


def _similarities(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact pairwise Jaccard similarity matrix. The diagonal is not meaningful."""
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_ids = ragged.parent_indices(offsets)[order]
    num_sets = len(offsets) - 1
    is_distinct = ragged.run_start_mask(shingles, set_ids)
    is_run_start = ragged.run_start_mask(shingles[is_distinct])
    set_ids = set_ids[is_distinct]
    set_sizes = np.bincount(set_ids)
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersections = np.zeros((num_sets, num_sets))
    block_width = MATRIX_CELLS // num_sets
    for start in range(0, columns.max(initial=-1) + 1, block_width):
        block = slice(*np.searchsorted(columns, [start, start + block_width]))
        incidence = np.zeros((num_sets, columns[block][-1] - start + 1), np.float32)
        incidence[set_ids[block], columns[block] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    """Yield each leaf's ``linked`` document count and connected component ``root``, per tile."""
    for rows, tile_offsets in _rebatch_by_group(batches, ["meeting", "low", "high"]):
        names = ("leaf", "copies", "part", "low", "high")
        columns = [rows[name].to_numpy(zero_copy_only=False) for name in names]
        results = []
        for tile in map(slice, tile_offsets, tile_offsets[1:]):
            leaf, copies, part, low, high = (column[tile] for column in columns)
            similarities = _similarities(*forest.shingles(rows["text"][tile]))
            # To avoid double counting, count a pair only in the tile formed by its two parts.
            belongs_to_tile = (part[:, None] + part == low + high) & (
                leaf[:, None] != leaf
            )
            is_link = belongs_to_tile & (similarities >= forest.threshold)
            roots = find_component_minima(len(leaf), *np.nonzero(np.triu(is_link)))
            results.append(np.stack([leaf, is_link @ copies, leaf[roots]]))
        links = np.hstack(results)
        yield pa.record_batch(list(links[:, links[1] > 0]), ["leaf", "linked", "root"])


def _build_comparison_tiles(
    members: DataFrame, texts: DataFrame, max_part_size: int
) -> DataFrame:
    """Join candidate group members to their texts and sort them into tiles.

    Members whose ``home`` is the group (``is_host``) are compared with the remaining members, and
    also with each other unless they form a clique.
    """
    weight = greatest("shingles", lit(MIN_SHINGLES))
    members = members.select(
        "leaf", "copies", "meeting", "is_host", weight.alias("weight")
    )
    members, metrics = checkpoint_with_metrics(
        members, total=expr("coalesce(sum(weight), 0)")
    )
    # Shrink parts by up to 8x when full-size parts would leave most tasks idle.
    weight_per_task = metrics["total"] // get_task_count(texts.sparkSession)
    part_size = min(max_part_size, max(max_part_size // 8, weight_per_task, 1))
    part_counts = members.groupBy("meeting").agg(
        expr(
            f"ceil(sum(IF(is_host, least(weight, {part_size}), 0)) / {part_size}) AS host_parts"
        ),
        expr(
            f"ceil(sum(IF(is_host, 0, least(weight, {part_size}))) / {part_size}) AS visitor_parts"
        ),
    )
    members_to_verify = lookup_join(
        members, part_counts.where("meeting >= 0 OR visitor_parts > 0"), ["meeting"]
    )
    leaf_hash = "xxhash64(leaf)"
    host_comparison_parts = (
        "sequence(IF(meeting < 0, host_parts, 0), host_parts + visitor_parts - 1)"
    )
    tiled = _replicate_to_tiles(
        members_to_verify.join(texts, "leaf"),
        ["meeting"],
        f"IF(is_host, pmod({leaf_hash}, host_parts), host_parts + pmod({leaf_hash}, visitor_parts))",
        f"IF(is_host, {host_comparison_parts}, sequence(0, host_parts - 1))",
    )
    return tiled.sortWithinPartitions("meeting", "low", "high", "leaf")


def _links_in_cliques(representatives: DataFrame) -> DataFrame:
    members = representatives.where("agent < 0").select("leaf", "copies", "agent")
    totals = members.groupBy("agent").agg(
        expr("sum(copies) total"), expr("min(leaf) root")
    )
    with_totals = lookup_join(members, totals, ["agent"])
    return with_totals.selectExpr("leaf", "total - copies AS linked", "root")


def _assign_classes(
    signatures: DataFrame, leaves: DataFrame, links: DataFrame
) -> DataFrame:
    """Propagate per-leaf results to all documents. Singletons are left out of the lookup tables."""
    link_counts = links.groupBy("leaf").agg(F.sum("linked").alias("linked"))
    roots = component_roots(links.select("leaf", "root")).withColumnRenamed(
        "node", "leaf"
    )
    linked_leaves = (
        leaves.join(link_counts.join(roots, "leaf", "left"), "leaf", "left")
        .withColumn("n_links", expr("copies - 1 + coalesce(linked, 0)"))
        .where("n_links > 0")
        .selectExpr(
            "text_sha256", "doc_id", "copies", "n_links", "coalesce(root, leaf) AS root"
        )
    )
    linked_leaves = materialize(linked_leaves, "linked")
    canonical_doc = F.min(struct(isnull("doc_id"), "doc_id", "text_sha256")).alias(
        "first"
    )
    classes = linked_leaves.groupBy("root").agg(
        canonical_doc, F.sum("copies").alias("class_size")
    )
    leaf_classes = lookup_join(linked_leaves, classes, ["root"], fact_bytes="160").drop(
        "doc_id"
    )
    documents = signatures.select("doc_id", "text_sha256")
    return lookup_join(
        documents, leaf_classes, ["text_sha256"], "left", fact_bytes="320"
    ).selectExpr(
        "doc_id",
        "IF(first IS NULL, doc_id, first.doc_id) AS class_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(class_size, 1L) AS class_size",
        "first IS NULL OR doc_id <=> first.doc_id AND text_sha256 = first.text_sha256 AS kept",
        "text_sha256",
    )


def similarity_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    trees: int = 32,
    part_leaves: int = MAX_PARTITION_LEAVES,
    part_shingles: int = MAX_PARTITION_SHINGLES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``class_id`` (the smallest id in its connected
    component), ``n_links`` (the number of other rows linked to it, including exact duplicates),
    ``class_size``, ``kept`` (whether it is the document with that smallest id) and ``text_sha256``.
    Every link is verified exactly. A pair at the threshold is found with probability ``recall``,
    and a more similar pair almost certainly.

    Words are compared without normalisation. A text shorter than a shingle counts as one shingle.
    Null texts and texts without words are never linked. Null ids sort last. Repeated rows are
    treated as exact duplicates and get the same result. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and shingle_words > 0):
        raise ValueError(
            "threshold and recall must be shares, and a shingle must have words"
        )
    texts = docs.select(
        col("doc_id").cast("bigint"), text_digest().alias("text_sha256"), "text"
    )
    forest = LSHForest(shingle_words, trees, threshold, recall)
    schema = "doc_id bigint, text_sha256 string, shingles bigint, labels array<bigint>"
    signatures = materialize(
        map_texts(texts, partial(_compute_signatures, forest=forest), schema),
        "signatures",
    )
    text_groups = signatures.where("shingles > 0").groupBy(
        "text_sha256", "shingles", "labels"
    )
    leaves = text_groups.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    leaves = leaves.sortWithinPartitions("text_sha256")
    leaves = materialize(
        leaves.withColumn("leaf", monotonically_increasing_id()), "leaves"
    )

    candidates = _find_candidate_leaves(docs, leaves, _stopping_nodes(leaves, forest))
    representatives = _with_representatives(candidates, forest)
    assignments = _assign_candidate_groups(representatives, forest, part_leaves)
    members = lookup_join(
        representatives.select("agent", "leaf", "copies", "shingles"),
        assignments,
        ["agent"],
    )
    tiles = _build_comparison_tiles(
        members, candidates.select("leaf", "text"), part_shingles
    )
    verified_links = tiles.mapInArrow(
        partial(_verify_tiles, forest=forest), _LINKS_SCHEMA
    )
    links = verified_links.unionByName(_links_in_cliques(representatives))
    return _assign_classes(signatures, leaves, materialize(links, "links"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row, with all its columns, per class found by ``similarity_classes``."""
    return keep_documents(docs, similarity_classes(docs, **options).where("kept"))
