"""Find point files that cover nearly the same cells, using MinHash LSH to avoid a cross join.

1. Each file's cells are reduced to a fixed number of min-hashes by one-permutation hashing (Li,
   Owen and Zhang, 2012).
2. Files with identical min-hashes share a *footprint*, so duplicates are never compared.
3. Footprints that match on a whole *band* of min-hashes are candidate pairs. Similar footprints
   match on many bands, so each can skip a few hot buckets, such as those from a popular road.
4. A *signature* made of a few bits per min-hash estimates each pair's Jaccard similarity in the
   task that generates the pair, so candidate pairs are never shuffled.
"""

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from trackatlas.functions.grid import CELL_COLUMNS
from trackatlas.operators.arrays import map_rows
from trackatlas.operators.joins import lookup_join, salted_join
from trackatlas.operators.points import quantize_points
from trackatlas.session import get_task_count
from trackatlas.sources.scratch import checkpoint

# These settings give a standard error below 0.02 for similarities of 0.6 or more.
MIN_HASHES = 1024
BITS_PER_HASH = 4

BANDS = 96
HASHES_PER_BAND = 7

# A footprint skips up to SPARED_BANDS of its largest buckets if they exceed HOT_BUCKET_THRESHOLD.
# Two footprints sharing more than SPARED_BANDS bands still match in the rarest one. At similarity
# 0.8, they share that many with probability 0.999.
SPARED_BANDS = 8
HOT_BUCKET_THRESHOLD = 8

# Rows per salt bucket in many-to-many joins.
_ROWS_PER_SALT = 1000

_ORDERS, _SCRAMBLERS = (
    np.random.default_rng(0).integers(0, 1 << 63, (2, MIN_HASHES)) | 1
)

# Unequal min-hashes differ in half of their bits on average, hence the factor of 2.
_SIMILARITY_SQL = f"""
    1 - 2 * aggregate(
        zip_with(signature_a, signature_b, (a, b) -> bit_count(a ^ b)), 0, (total, n) -> total + n
    ) / {MIN_HASHES * BITS_PER_HASH}
"""


def _compute_minhash(
    bins: tuple[np.ndarray, np.ndarray],
) -> tuple[str, np.ndarray, np.ndarray]:
    """Compute a file's footprint, band keys and signature from its hash bins.

    A bin's min-hash is its smallest cell hash. Empty bins are densified by selecting a cell with a
    bin-specific permutation.
    """
    bin_minima, cell_hashes = bins[0], np.unique(bins)
    empty_bins = np.setdiff1d(
        np.arange(MIN_HASHES), bin_minima % MIN_HASHES, assume_unique=True
    )
    minhashes = np.empty(MIN_HASHES, np.int64)
    minhashes[bin_minima % MIN_HASHES] = bin_minima
    minhashes[empty_bins] = cell_hashes[
        np.outer(_ORDERS[empty_bins], cell_hashes).argmin(axis=1)
    ]
    mixed_hashes = minhashes * _SCRAMBLERS
    band_keys = mixed_hashes[: BANDS * HASHES_PER_BAND].reshape(BANDS, -1).sum(axis=1)
    top_bits = mixed_hashes[:, None] << np.arange(BITS_PER_HASH) < 0
    footprint = hashlib.blake2b(minhashes, digest_size=16).hexdigest()
    return footprint, band_keys, np.packbits(top_bits).view(np.int64)


def compute_file_signatures(points: DataFrame) -> DataFrame:
    """Compute each file's ``footprint``, ``band_keys`` and ``signature``.

    Each task reduces a file to two cell hashes per bin, so a large file costs no more than any
    other. Keeping both the minimum and the maximum stops a small file from losing a cell when two
    collide in a bin.
    """
    file_bins = (
        quantize_points(points)
        .selectExpr("file_id", "xxhash64(lat_q, lon_q) AS cell")
        .groupBy("file_id", expr(f"pmod(cell, {MIN_HASHES})"))
        .agg(expr("struct(min(cell), max(cell)) AS bin"))
        .repartition(get_task_count(points.sparkSession), "file_id")
        .groupBy("file_id")
        .agg(expr("collect_list(bin) AS bins"))
    )
    output_schema = "footprint string, band_keys array<bigint>, signature array<bigint>"
    return map_rows(
        file_bins, _compute_minhash, ["bins"], output_schema, rows_at_once=1024
    )


def _suffix_columns(df: DataFrame, suffix: str, shared: str = "") -> DataFrame:
    return df.toDF(
        *(name if name == shared else f"{name}_{suffix}" for name in df.columns)
    )


def candidate_bands(footprints: DataFrame) -> DataFrame:
    """Return one row per footprint and candidate band, with preceding band keys in ``earlier``."""
    band_keys = footprints.selectExpr("footprint", "explode(band_keys) AS band_key")
    shared_buckets = (
        band_keys.groupBy("band_key")
        .agg(expr("count(*) AS holders"))
        .where("holders > 1")
    )
    ranked = "sort_array(collect_list(struct(holders, band_key)), false)"
    retained_bands = f"filter({ranked}, (band, place) -> place >= {SPARED_BANDS} OR band.holders <= {HOT_BUCKET_THRESHOLD})"
    by_footprint = lookup_join(band_keys, shared_buckets, ["band_key"]).groupBy(
        "footprint"
    )
    return (
        footprints.join(
            by_footprint.agg(expr(f"reverse({retained_bands}.band_key) AS kept")),
            "footprint",
        )
        .selectExpr(
            "footprint", "signature", "kept", "posexplode(kept) AS (place, band_key)"
        )
        .selectExpr(
            "footprint", "signature", "band_key", "slice(kept, 1, place) AS earlier"
        )
    )


def find_similar_footprints(footprints: DataFrame, threshold: float) -> DataFrame:
    """Return footprint pairs meeting ``threshold``, each matched only in its rarest shared band."""
    bands = checkpoint(candidate_bands(footprints))
    left, right = (_suffix_columns(bands, suffix, shared="band_key") for suffix in "ab")
    return (
        salted_join(left, right, ["band_key"], rows_per_salt=_ROWS_PER_SALT)
        .where("footprint_a < footprint_b AND NOT arrays_overlap(earlier_a, earlier_b)")
        # Use a generator so that the estimate is not recomputed in the filter.
        .withColumn("similarity_estimate", expr(f"explode(array({_SIMILARITY_SQL}))"))
        .where(col("similarity_estimate") >= threshold)
        .select("footprint_a", "footprint_b", "similarity_estimate")
    )


def find_similar_files(points: DataFrame, threshold: float) -> DataFrame:
    """Return pairs ``file_a`` < ``file_b`` whose ``similarity_estimate`` meets ``threshold``."""
    signatures = checkpoint(compute_file_signatures(points))
    footprints = signatures.drop("file_id").dropDuplicates(["footprint"])
    duplicate_footprints = signatures.groupBy("footprint").count().where("count > 1")
    matches = find_similar_footprints(footprints, threshold).union(
        duplicate_footprints.selectExpr("footprint", "footprint AS same", "1D")
    )
    files = signatures.selectExpr("footprint", "file_id AS file")
    left_matches = lookup_join(
        _suffix_columns(files, "a"), matches, ["footprint_a"], fact_bytes="128"
    )
    file_pairs = salted_join(
        left_matches,
        _suffix_columns(files, "b"),
        ["footprint_b"],
        rows_per_salt=_ROWS_PER_SALT,
    )
    return file_pairs.where("footprint_a != footprint_b OR file_a < file_b").selectExpr(
        "least(file_a, file_b) AS file_a",
        "greatest(file_a, file_b) AS file_b",
        "similarity_estimate",
    )


def find_duplicate_files(points: DataFrame) -> DataFrame:
    """Map each duplicate file to its original: the lowest-ID file with exactly the same cells.

    Cell sets are compared using an order-independent 128-bit fingerprint.
    """
    fingerprint_columns = ["cells", "hash_0", "hash_1"]
    hashes = [
        expr(f"bit_xor(xxhash64({n}, lat_q, lon_q)) AS hash_{n}") for n in range(2)
    ]
    cells = quantize_points(points).select("file_id", *CELL_COLUMNS).distinct()
    fingerprints = checkpoint(
        cells.groupBy("file_id").agg(expr("count(*) AS cells"), *hashes)
    )
    originals = (
        fingerprints.groupBy(*fingerprint_columns)
        .agg(expr("min(file_id) AS original_id"), expr("count(*) - 1 AS copies"))
        .where("copies > 0")
    )
    duplicates = lookup_join(fingerprints, originals, fingerprint_columns).where(
        "file_id != original_id"
    )
    return duplicates.select("file_id", "original_id", "cells", "copies")
