"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, desc, expr

from trackatlas.session import get_task_count
from trackatlas.sources.scratch import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.trackatlas.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 1_000_000

# Cap the number of salted keys to bound their broadcast size. Any key beyond the cap holds less
# than 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 100_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    fact_bytes: str = "64",
) -> DataFrame:
    """Join ``lookup_df`` to ``df``, broadcasting it if small and salting hot keys otherwise.

    ``fact_bytes`` is an SQL expression for the size of one lookup row. ``how`` is ``inner``,
    ``left``, ``left_semi`` or ``left_anti``.
    """
    lookup_df, metrics = checkpoint_with_metrics(
        lookup_df, size=expr(f"coalesce(sum({fact_bytes}), 0)")
    )
    broadcast_limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    if metrics["size"] <= broadcast_limit:
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join by salting the hot keys in ``df`` and replicating their lookup rows for each salt.

    The target salt bucket size is the smaller of ``rows_per_salt`` and a quarter of the average
    rows per task.
    """
    # Checkpointing avoids computing the input twice and fixes the row order, so a retried task
    # assigns every row the same salt.
    df, metrics = checkpoint_with_metrics(df, total=count("*"))
    num_tasks = get_task_count(df.sparkSession)
    bucket_size = min(rows_per_salt, metrics["total"] // (4 * num_tasks) + 1)
    hot_keys = broadcast(
        df.groupBy(*on)
        .agg(expr(f"ceil(count(*) / {bucket_size}) AS salts"))
        .where("salts > 1")
        .orderBy(desc("salts"), *on)
        .limit(MAX_HOT_KEYS)
    )

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        salted = side.join(hot_keys, list(on), "left").withColumn(
            "salt", expr(salt_expr)
        )
        return salted.drop("salts").repartition(num_tasks, *on, "salt")

    left = add_salt(
        df, "pmod(xxhash64(monotonically_increasing_id()), coalesce(salts, 1))"
    )
    right = add_salt(lookup_df, "explode(sequence(0L, coalesce(salts, 1) - 1))")
    return left.join(right.hint("merge"), [*on, "salt"], how).drop("salt")
