"""Exact text deduplication with a file-backed extendible hash index, using only Spark SQL functions.

The leading bits of a text's hash key select a directory slot, which points to a bucket. While any
bucket is over capacity the directory doubles, and only the overfull buckets split. Each task writes
the entries for a range of buckets: one per distinct text, compared byte for byte, with hash
collisions resolved by chaining.

Duplicates share a key, so splitting cannot separate them. A bucket with too many duplicates gets
overflow pages, which are distributed across tasks and merged on read.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    shiftright,
    shiftrightunsigned,
    size,
    spark_partition_id,
    xxhash64,
)

from trackatlas.llm.corpus import (
    keep_documents,
    materialize,
    scratch_path,
    text_digest,
    text_or_empty,
    temp_directory,
)
from trackatlas.session import get_task_count
from trackatlas.sources.scratch import checkpoint, checkpoint_with_metrics
from trackatlas.sources.tables import write_table

KEY_BITS = 62
BUCKET_BYTES = 4 << 20

# Maximum directory depth, which limits the broadcast to 2**20 narrow rows.
# At this depth buckets can exceed their capacity, and their sorts spill to disk.
MAX_DEPTH = 20

# Per-row overhead on top of the text, so that empty texts also count toward the page size.
ENTRY_BYTES = 64

_ENTRY_COLUMNS = ["key", "page", "link"]
_ENTRY_SCHEMA = "bucket bigint, pages int, key bigint, page int, link int, text string, doc_ids array<bigint>"


def _compute_slot_loads(keyed_df: DataFrame, bucket_bytes: int) -> DataFrame:
    """Return the bytes per slot at ``MAX_DEPTH``: ``stored`` (once per key) and ``received`` (all)."""
    row_bytes = octet_length("text").cast("bigint") + ENTRY_BYTES
    # Splitting cannot fit a text larger than a bucket, so cap each text at half a bucket.
    key_loads = keyed_df.groupBy("key").agg(
        least(F.max(row_bytes), lit(bucket_bytes // 2)).alias("stored"),
        F.sum(row_bytes).alias("received"),
    )
    return _sum_loads(key_loads, shiftright("key", KEY_BITS - MAX_DEPTH).alias("cell"))


def _sum_loads(loads: DataFrame, group_key: Column) -> DataFrame:
    return loads.groupBy(group_key).agg(
        *(F.sum(name).alias(name) for name in ("stored", "received"))
    )


def _grow_directory(slot_loads: DataFrame, bucket_bytes: int) -> tuple[DataFrame, int]:
    """Double the directory until all buckets fit, up to ``MAX_DEPTH``. Return it and its depth."""
    slots = slot_loads.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS slot", "0 AS depth"
    )
    is_overfull = coalesce("stored", lit(0)) > bucket_bytes
    for global_depth in range(MAX_DEPTH + 1):
        loads = _sum_loads(
            slot_loads, shiftright("cell", MAX_DEPTH - global_depth).alias("slot")
        )
        slots_with_loads, metrics = checkpoint_with_metrics(
            slots.join(loads, "slot", "left"), overfull=count_if(is_overfull)
        )
        if not metrics["overfull"]:
            break
        slots = slots_with_loads.select(
            expr("explode(array(2 * slot, 2 * slot + 1)) AS slot"),
            (col("depth") + is_overfull.cast("int")).alias("depth"),
        )
    # A bucket's id is the first slot that points to it.
    bucket = expr(f"slot - slot % shiftleft(1L, {global_depth} - depth)")
    received_bytes = F.sum("received").over(Window.partitionBy(bucket))
    num_pages = greatest(lit(1), ceil(received_bytes / (2 * bucket_bytes))).cast("int")
    directory = slots_with_loads.select(
        "slot", "depth", bucket.alias("bucket"), num_pages.alias("pages")
    )
    return directory, global_depth


def build_index(
    docs: DataFrame,
    path: str,
    bucket_bytes: int = BUCKET_BYTES,
    key: Column | None = None,
) -> None:
    """Write a text index to a new ``path`` as a ``directory`` table and an ``entries`` table.

    Each entry holds a text and its ``doc_ids`` in descending order. ``link`` is the entry's position
    in its key's collision chain. Pass ``key`` to use a different 64-bit hash of ``text``; collisions
    affect performance but never the result.
    """
    hash_key = shiftrightunsigned(
        xxhash64("text") if key is None else key, 64 - KEY_BITS
    )
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    keyed_df = texts.withColumn("key", hash_key)
    directory, depth = _grow_directory(
        checkpoint(_compute_slot_loads(keyed_df, bucket_bytes)), bucket_bytes
    )
    directory = write_table(directory, f"{path}/directory")

    num_tasks = get_task_count(docs.sparkSession)
    slotted_df = keyed_df.withColumn("slot", shiftright("key", KEY_BITS - depth))
    # Salt with the input partition id so that even duplicates sharing a doc_id spread across pages.
    page = pmod(xxhash64("doc_id", spark_partition_id()), col("pages")).cast("int")
    partition_id = expr(
        f"CAST((shiftright(bucket * {num_tasks}, {depth}) + page) % {num_tasks} AS INT)"
    )
    partitioned_df = (
        slotted_df.join(broadcast(directory), "slot")
        .withColumn("page", page)
        .withColumn("owner", partition_id)
        .repartitionById(num_tasks, "owner")
    )
    chain_window = Window.partitionBy("owner", "key", "page").orderBy("text")
    entries = (
        partitioned_df.groupBy("owner", "key", "page", "bucket", "pages", "text")
        .agg(expr("sort_array(collect_list(struct(doc_id)), false).doc_id AS doc_ids"))
        .withColumn("link", row_number().over(chain_window))
    )
    entries.drop("owner").write.parquet(f"{path}/entries")


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read the index entries. Files are sorted by key, so a key filter skips most of them."""
    return spark.read.schema(_ENTRY_SCHEMA).parquet(f"{path}/entries")


def read_groups(spark: SparkSession, path: str) -> DataFrame:
    """Return each indexed row with its duplicate group; see ``find_exact_duplicates``."""
    page_summary_columns = {
        "keep_id": get("doc_ids", 0),
        "group_size": size("doc_ids").cast("bigint"),
        "has_keeper": lit(True),
        "text_sha256": text_digest(),
    }
    entries = read_entries(spark, path).withColumns(page_summary_columns)
    overflow_entries = entries.where("pages > 1")
    # Only per-page summaries go through this window; the id lists are never concatenated.
    text_window = Window.partitionBy("key", "text")
    rank_window = text_window.orderBy(desc("keep_id"), "page")
    group_summaries = overflow_entries.select(
        *_ENTRY_COLUMNS,
        F.max("keep_id").over(text_window).alias("keep_id"),
        F.sum("group_size").over(text_window).alias("group_size"),
        (row_number().over(rank_window) == 1).alias("has_keeper"),
        "text_sha256",
    )
    merged = overflow_entries.select(*_ENTRY_COLUMNS, "doc_ids").join(
        group_summaries, _ENTRY_COLUMNS
    )
    groups = entries.where("pages = 1").select(*merged.columns).unionByName(merged)
    members = groups.select(
        *page_summary_columns, posexplode("doc_ids").alias("place", "doc_id")
    )
    is_kept = expr("has_keeper AND place = 0 AS kept")
    return members.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def find_exact_duplicates(
    docs: DataFrame, path: str | None = None, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group identical texts, writing the index to ``path`` (scratch space by default).

    Returns one row per input row with ``doc_id``, ``keep_id`` (the largest id with the same text),
    ``group_size``, ``kept`` and ``text_sha256``. Null text is treated as empty, and a null id as
    the smallest. Duplicate rows are all counted, and exactly one row per text is kept. Other
    columns are ignored.
    """
    path = path or scratch_path(docs.sparkSession, "text-index")
    build_index(docs, path, bucket_bytes)
    return read_groups(docs.sparkSession, path)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    with temp_directory(docs.sparkSession, "text-index") as path:
        deduplicated_df = materialize(
            find_exact_duplicates(docs, path).where("kept"), "kept"
        )
    return keep_documents(docs, deduplicated_df)
