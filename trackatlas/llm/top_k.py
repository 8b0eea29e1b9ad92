"""Exact top-k inner product search, using dual-tree search over a distributed cover tree.

1. The top level is a set of centres chosen from a block-sized sample of the data. Every query and
   data vector is assigned to the *cell* of its nearest centre.
2. Each cell is partitioned into blocks of bounded size, even if all its vectors are identical, and
   every block is indexed once as a cover tree.
3. Each query tree probes one block of its highest-scoring cell. The kth scores found there are
   lower bounds, and cells whose covering radius cannot reach them are pruned before any shuffle.
4. The query trees probe all blocks of the remaining cells. A task holds one data tree in memory
   while streaming the query trees, and emits only the matches that meet a query's lower bound.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from trackatlas.llm import cover_tree, ragged
from trackatlas.llm.corpus import arrow_schema, materialize
from trackatlas.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from trackatlas.llm.hilbert import long_array
from trackatlas.session import get_task_count

# Vector components per data block and query block: 16,384 and 1,024 vectors at 64 dimensions.
BLOCK_COMPONENTS = 1 << 20
QUERY_BLOCK_DIVISOR = 16

# One cell per data block, up to this limit. Only per-cell statistics are collected to the driver.
MAX_CELLS = 1024

LEAF_SIZE = 64

_ROUTED_SCHEMA = "vec_id bigint, vector array<bigint>, cell int, distance double"
_TREE_SCHEMA = (
    "ids array<bigint>, vectors array<bigint>, start array<bigint>, size array<bigint>, "
    "radius array<double>, first_child array<bigint>, child_count array<bigint>"
)
_BLOCK_SCHEMA = f"block bigint, cells array<int>, floors array<bigint>, {_TREE_SCHEMA}"
_MATCH_SCHEMA = (
    "query_id bigint, query_block bigint, query_row bigint, vec_id bigint, score bigint"
)

# Callback that probes a data tree (None for an empty block) with a one-row batch holding a query tree.
ProbeFunction = Callable[[pa.RecordBatch, CoverTree | None], Iterator[list]]


def quantize_embedding(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if not a finite 33-bit number."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2**32, floor(scaled))

    return transform(embedding, quantize_component)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return typed.where(col("vec_id").isNotNull() & (squared_norm < 2.0**62))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to ``dim`` columns."""
    vectors = pc.list_slice(vectors, 0, dim)
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), dim), np.int64)
    matrix[np.arange(dim) < sizes[:, None]] = pc.list_flatten(vectors)
    return matrix


def _serialize_tree(
    block_id: int, cells: np.ndarray, lower_bounds: np.ndarray, tree: CoverTree
) -> list:
    arrays = (cells.astype(np.int32), lower_bounds, *tree)
    return [
        [block_id],
        *(
            ragged.to_list_array(array.ravel(), np.array([0, array.size]))
            for array in arrays
        ),
    ]


def _deserialize_tree(row: pa.RecordBatch) -> CoverTree:
    tree = CoverTree(*(row[name][0].values.to_numpy() for name in CoverTree._fields))
    return tree._replace(vectors=tree.vectors.reshape(len(tree.ids), -1))


def _lookup_by_cell(values: np.ndarray) -> Column:
    return get(long_array(values.tolist()), "cell")


class BlockIndex:
    """Cover tree index of vectors partitioned by nearest centre. ``trees`` has one row per block.

    ``parts`` holds each cell's block count and ``radii`` its covering radius. Part ``p`` of cell
    ``c`` is block ``c + p * MAX_CELLS``. A block's ``cells`` column holds the cell whose centre has
    the highest inner product with the block's mean vector.
    """

    def __init__(
        self, vectors: DataFrame, centres: np.ndarray, block_rows: int, leaf_size: int
    ):
        routed = materialize(self._route(vectors, centres), "routed-vectors")
        self.parts = np.zeros(len(centres), np.int64)
        self.radii = np.zeros(len(centres))
        cell_stats = routed.groupBy("cell").agg(
            ceil(F.count("*") / block_rows), F.max("distance")
        )
        for cell, num_blocks, radius in cell_stats.collect():
            self.parts[cell], self.radii[cell] = num_blocks, radius
        schema = arrow_schema(_BLOCK_SCHEMA)

        def index_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            matrix = _to_matrix(table["vector"], centres.shape[1])
            tree = cover_tree.build_tree(table["vec_id"].to_numpy(), matrix, leaf_size)
            best_cell = np.argmax(centres @ matrix.mean(axis=0), keepdims=True)
            lower_bounds = np.full(len(matrix), NO_SCORE)
            return pa.table(
                _serialize_tree(key[1].as_py(), best_cell, lower_bounds, tree),
                schema=schema,
            )

        salt = pmod(xxhash64("row"), _lookup_by_cell(self.parts))
        num_tasks = int(self.parts.sum().clip(1, get_task_count(vectors.sparkSession)))
        partition_id = (
            _lookup_by_cell(ragged.sizes_to_offsets(self.parts)) + salt
        ) % num_tasks
        partition_cols = {
            "block": col("cell") + salt * MAX_CELLS,
            "task": partition_id.cast("int"),
        }
        partitioned = routed.withColumns(partition_cols).repartitionById(
            num_tasks, "task"
        )
        trees = partitioned.groupBy("task", "block").applyInArrow(
            index_block, _BLOCK_SCHEMA
        )
        self.trees = materialize(trees, "trees")

    @staticmethod
    def _route(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
        schema = arrow_schema(_ROUTED_SCHEMA)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nearest = cover_tree.find_nearest_centres(
                    _to_matrix(batch["vector"], centres.shape[1]), centres
                )
                yield pa.record_batch([*batch.columns, *nearest], schema=schema)

        # Salting by row id spreads even duplicate rows across blocks. The id is stable once materialized.
        return vectors.mapInArrow(assign_cells, _ROUTED_SCHEMA).withColumn(
            "row", monotonically_increasing_id()
        )


def _plan_cells(data: DataFrame, block_components: int) -> tuple[np.ndarray, int]:
    """Return the cell centres and the number of vectors per block."""
    num_rows, dim = data.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    block_rows = max(block_components // dim, 1)
    num_blocks = num_rows // block_rows + 1
    sample = (
        data.where(xxhash64("vec_id") % num_blocks == 0).limit(block_rows).toArrow()
    )
    points = (
        _to_matrix(sample["vector"], dim) if sample.num_rows else np.zeros((1, dim))
    )
    return (
        cover_tree.sample_farthest_points(
            points.astype(float), min(num_blocks, MAX_CELLS)
        ),
        block_rows,
    )


def _probe_trees(
    query_trees: DataFrame,
    data_trees: DataFrame,
    block_counts: np.ndarray,
    probe: ProbeFunction,
    output_schema: str,
) -> DataFrame:
    """Run each query tree against the first ``block_counts`` data trees of each of its ``cells``.

    To handle skew, a data tree with more than one task's share of the probes is replicated, with
    the ``lane`` column as the salt.
    """
    num_tasks = get_task_count(data_trees.sparkSession)
    schema = arrow_schema(output_schema)
    query_trees = query_trees.withColumn("cell", explode("cells"))
    probe_counts = np.zeros_like(block_counts)
    for cell, count in query_trees.groupBy("cell").count().collect():
        probe_counts[cell] = count
    replicas = np.minimum(
        probe_counts,
        np.ceil(probe_counts * num_tasks / max(probe_counts @ block_counts, 1)),
    ).astype(np.int64)

    def explode_range(stop: Column) -> Column:
        return explode(sequence(lit(0), greatest(stop - 1, lit(0))))

    build_side = (
        data_trees.selectExpr(
            "*", f"int(block % {MAX_CELLS}) cell", f"block div {MAX_CELLS} part"
        )
        .where(
            (col("part") < _lookup_by_cell(block_counts))
            & (_lookup_by_cell(replicas) > 0)
        )
        .select(
            "*",
            explode_range(_lookup_by_cell(replicas)).alias("lane"),
            lit(False).alias("is_guest"),
        )
    )
    salt = expr(f"block % {MAX_CELLS} + block div {MAX_CELLS}") % _lookup_by_cell(
        replicas
    )
    probe_side = query_trees.withColumns({"lane": salt, "is_guest": lit(True)})
    probe_side = probe_side.withColumn(
        "part", explode_range(_lookup_by_cell(block_counts))
    )
    join_key_offset = _lookup_by_cell(
        ragged.sizes_to_offsets(block_counts.clip(1) * replicas)
    )
    copartitioned = (
        build_side.unionByName(probe_side)
        .withColumn(
            "meeting",
            join_key_offset + col("part") * _lookup_by_cell(replicas) + col("lane"),
        )
        .drop("cells", "cell", "part", "lane")
        .repartitionById(num_tasks, expr(f"int(meeting % {num_tasks})"))
        .sortWithinPartitions("meeting", "is_guest")
    )

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data_tree_by_key = {}
        for row in (
            batch[i : i + 1] for batch in batches for i in range(batch.num_rows)
        ):
            join_key = row["meeting"][0].as_py()
            if row["is_guest"][0].as_py():
                for columns in probe(row, data_tree_by_key.get(join_key)):
                    yield pa.record_batch(columns, schema=schema)
            else:
                data_tree_by_key = {join_key: _deserialize_tree(row)}

    return copartitioned.mapInArrow(probe_partition, output_schema)


def plan_probes(
    queries: DataFrame, data: DataFrame, k: int, block_components: int, leaf_size: int
) -> tuple[DataFrame, BlockIndex]:
    """Return the query trees, with lower bounds (``floors``) and candidate ``cells``, and the index."""
    centres, block_rows = _plan_cells(_filter_valid_vectors(data), block_components)
    index = BlockIndex(_filter_valid_vectors(data), centres, block_rows, leaf_size)
    query_block_rows = max(block_rows // QUERY_BLOCK_DIVISOR, 1)
    radii = index.radii
    query_trees = BlockIndex(
        _filter_valid_vectors(queries).distinct(), centres, query_block_rows, leaf_size
    ).trees

    def prune_cells(row: pa.RecordBatch, data_tree: CoverTree | None) -> Iterator[list]:
        query_tree = _deserialize_tree(row)
        lower_bounds = row["floors"][0].values.to_numpy()
        if data_tree is not None:
            lower_bounds = DualTreeSearch(query_tree, data_tree, k).scores[:, -1]
        cells = cover_tree.find_candidate_balls(
            query_tree, lower_bounds, centres, radii
        )
        yield _serialize_tree(row["block"][0].as_py(), cells, lower_bounds, query_tree)

    probe_plan = _probe_trees(
        query_trees, index.trees, index.parts.clip(0, 1), prune_cells, _BLOCK_SCHEMA
    )
    return materialize(probe_plan, "visits"), index


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return each query's top ``k`` rows of ``data``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. The centres are chosen from a sample of
    at most ``block_components`` components of the data; they affect performance, never the result.

    A query never matches its own id, and ties go to the smaller id. Shorter vectors are zero-padded.
    A row is excluded if its id, its vector or a component is null, or if its L2 norm is 2**31 or
    more, since its scores could overflow. Duplicate data rows each count; duplicate queries count
    once, and different vectors with the same query id are ranked separately.
    Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search_block(
        row: pa.RecordBatch, data_tree: CoverTree | None
    ) -> Iterator[list]:
        if data_tree is not None:
            query_tree = _deserialize_tree(row)
            result = DualTreeSearch(
                query_tree, data_tree, k, row["floors"][0].values.to_numpy()
            )
            query_rows, ranks = np.nonzero(result.scores != NO_SCORE)
            matches = result.ids[query_rows, ranks], result.scores[query_rows, ranks]
            yield [
                query_tree.ids[query_rows],
                pa.repeat(row["block"][0], len(query_rows)),
                query_rows,
                *matches,
            ]

    query_trees, index = plan_probes(queries, data, k, block_components, leaf_size)
    matches = _probe_trees(
        query_trees, index.trees, index.parts, search_block, _MATCH_SCHEMA
    )
    rank_window = Window.partitionBy("query_block", "query_row").orderBy(
        desc("score"), "vec_id"
    )
    ranked = matches.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
