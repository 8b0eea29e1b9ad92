import pytest

from tests.helpers import assert_rows_equal, collect_rows
from trackatlas.operators.sampling import sample_per_tile
from trackatlas.operators.similarity import (
    candidate_bands,
    compute_file_signatures,
    find_similar_files,
)
from trackatlas.operators.sketches import (
    estimate_hot_cells,
    estimate_tile_cells,
    sketch_tile_cells,
)


@pytest.mark.parametrize("is_hot", ["id < 2000", "id >= 198000", "id % 100 = 0"])
def test_detects_hot_cell_regardless_of_row_order(spark, is_hot):
    lon_expr = (
        f"CASE WHEN {is_hot} THEN -7000 WHEN id % 250 = 1 THEN -9000 ELSE 1000 * id END"
    )
    ids_df = spark.range(200_000, numPartitions=2)
    points_df = ids_df.selectExpr("-5000L AS lat_e7", f"{lon_expr} AS lon_e7")
    [(lat_q, lon_q, estimate)] = collect_rows(estimate_hot_cells(points_df, share=0.01))
    assert (lat_q, lon_q) == (-5, -7) and 1750 <= estimate <= 2000


def test_sketches_stay_small_and_count_shared_cells_once(spark):
    def make_points(source: str, start_id: int):
        coord_exprs = "1000 * (1 + id div 500) AS lat_e7", "1000 * (id % 500) AS lon_e7"
        return spark.range(start_id, start_id + 200_000).selectExpr(
            f"'{source}' AS source", *coord_exprs
        )

    sketches_df = sketch_tile_cells(make_points("old", 0)).union(
        sketch_tile_cells(make_points("new", 100_000))
    )
    assert sketches_df.where("length(sketch) > 17000").isEmpty()
    within_tolerance_df = estimate_tile_cells(sketches_df).selectExpr(
        "z", "abs(cells_estimate - 300000) < 9000"
    )
    assert_rows_equal(within_tolerance_df, [(z, True) for z in range(9)])


def test_sample_is_independent_of_row_order_and_margin(spark):
    points_df = spark.range(3000).selectExpr(
        "id % 7 AS file_id",
        "id AS line_no",
        "IF(id < 5, 0L, 50000000) AS lat_e7",
        "0L AS lon_e7",
    )
    sample = collect_rows(sample_per_tile(points_df, 20))
    assert len(sample) == 25
    assert_rows_equal(sample_per_tile(points_df.repartition(5), 20, margin=0.1), sample)


@pytest.mark.usefixtures("no_broadcasts")
def test_truncated_files_above_threshold_match_every_full_copy(spark):
    # Each of 30 tracks (100 to 3,000 cells) has two full copies and two truncated to 80% and 45%.
    points_df = (
        spark.range(120)
        .selectExpr("id AS file_id", "id div 4 + 1 AS track")
        .selectExpr(
            "*",
            "explode(sequence(1, track * array(100, 100, 80, 45)[file_id % 4])) step",
        )
        .selectExpr("file_id", "1000 * track AS lat_e7", "1000 * step AS lon_e7")
    )
    similar_df = find_similar_files(points_df, 0.7)
    pairs_df = similar_df.selectExpr(
        "file_a", "file_b", "INT(10 * similarity_estimate + 0.5)"
    )
    similarity_tenths = {(0, 1): 10, (0, 2): 8, (1, 2): 8}
    assert_rows_equal(
        pairs_df,
        [
            (n + a, n + b, similarity_tenths[a, b])
            for n in range(0, 120, 4)
            for a, b in similarity_tenths
        ],
    )


def test_files_sharing_a_road_produce_few_candidate_pairs(spark):
    # 1,000 files each have 120 shared road cells and 80 others, which are unique to the file
    # except for 70 shared by files 0 and 1.
    cell_row_expr = (
        "CASE WHEN step < 120 THEN -1 WHEN step < 190 AND id = 1 THEN 0 ELSE id END"
    )
    steps_df = spark.range(1000).selectExpr("id", "explode(sequence(0L, 199L)) AS step")
    points_df = steps_df.selectExpr(
        "id AS file_id", f"1000 * {cell_row_expr} AS lat_e7", "1000 * step lon_e7"
    )
    buckets_df = (
        candidate_bands(compute_file_signatures(points_df).checkpoint())
        .groupBy("band_key")
        .count()
    )
    assert sum(size * (size - 1) // 2 for _, size in collect_rows(buckets_df)) < 500
    assert_rows_equal(
        find_similar_files(points_df, 0.7).select("file_a", "file_b"), [(0, 1)]
    )
