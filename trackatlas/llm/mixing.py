"""Mix sources to target weights with weighted fair queueing, using only Spark SQL functions.

Each source is a queue of documents, reshuffled for each epoch. The *virtual finish time* of a
queued copy is its source's cumulative word count, including that copy, divided by the source's
weight. The mix is all copies ordered by finish time and truncated at the budget. Every prefix keeps
the sources in proportion, and an exhausted source's share is redistributed to the others.

All running totals are computed over range slices, so no source has to fit in one task. Document
text is not shuffled until the mix has been planned.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trackatlas.llm.corpus import (
    materialize,
    deduplicate_by_key,
    text_or_empty,
    unique_column_name,
)
from trackatlas.llm.words import WORD_PATTERN
from trackatlas.operators.joins import lookup_join
from trackatlas.operators.ordering import assign_range_slices, with_running_total
from trackatlas.sources.scratch import checkpoint

Weights = Mapping[str | None, float] | Sequence[float]

_SOURCE_BYTES = "96 + coalesce(octet_length(queue.source), 0)"


def _document_key() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("text_hash"))


def _with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Range-sort the rows and add the running total of ``value_col``, which must hold integers."""
    totals_df = with_running_total(
        assign_range_slices(df, order_by), order_by, value_col
    )
    return totals_df.withColumnRenamed("running_total", output_col).drop("grand_total")


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or not max(values):
        raise ValueError("weights must not be negative, and one must be positive")
    weight_array = array(*(lit(float(value)) for value in values))
    if isinstance(weights, Mapping):
        source_names = array(*(array(lit(name).cast("string")) for name in weights))
        weight_index = array_position(source_names, array("queue.source")) - 1
    else:
        sources_df = _with_running_total(
            sources_df.withColumn("one", lit(1)), ["queue"], "one", "number"
        )
        weight_index = (col("number") - 1) % len(values)
    weight = coalesce(get(weight_array, weight_index.cast("int")), lit(0.0))
    return sources_df.select("queue", "source_size", weight.alias("weight"))


def _solve_words_per_weight(sources_df: DataFrame, budget: float) -> float:
    """Find the words per unit of weight that fill the budget, capping each source at its supply."""
    words_per_weight = 0.0
    while True:
        is_exhausted = col("supply") <= col("weight") * words_per_weight
        exhausted_words, active_weight = sources_df.agg(
            F.sum(when(is_exhausted, col("supply")).otherwise(0)),
            F.sum(when(~is_exhausted, col("weight").cast("decimal(38, 18)"))),
        ).first()
        if (
            not active_weight
            or (budget - exhausted_words) / float(active_weight) <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = (budget - exhausted_words) / float(active_weight)


def _plan(
    docs: DataFrame, weights: Weights, share: float, max_epochs: int, seed: int
) -> DataFrame:
    if max_epochs < 1 or share < 0:
        raise ValueError("max_epochs must be positive, and share must not be negative")
    # The row id only distinguishes duplicate rows, and is stable once materialized.
    sizes_df = docs.select(
        _document_key().alias("document"),
        monotonically_increasing_id().alias("row"),
        struct(isnull("source").alias("is_null"), "source").alias("queue"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size"),
    )
    sizes_df = materialize(sizes_df, "sizes")
    sources_df = checkpoint(
        sizes_df.groupBy("queue").agg(F.sum("size").alias("source_size"))
    )
    budget = share * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    supply = when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0)
    sources_df = _with_weights(sources_df, weights).withColumn("supply", supply)
    sources_df = materialize(
        _with_running_total(sources_df, ["queue"], "source_size", "queue_end"),
        "sources",
    )
    target = least(
        col("weight") * _solve_words_per_weight(sources_df, budget), col("supply")
    )

    copies_df = (
        lookup_join(
            sizes_df,
            sources_df.withColumn("target", target),
            ["queue"],
            "inner",
            _SOURCE_BYTES,
        )
        .withColumn("epoch", explode(sequence(lit(1), lit(max_epochs))))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "document"))
    )
    sort_keys = ["queue", "epoch", "lot", "row"]
    queued_df = _with_running_total(copies_df, sort_keys, "size", "queued")
    source_running_total = (
        col("queued") - (col("queue_end") - col("source_size")) * max_epochs
    )
    is_eligible = (col("weight") > 0) & (col("size") > 0)
    finish_times_df = queued_df.select(
        *sort_keys,
        *("document", "size", "source_size", "target"),
        when(is_eligible, source_running_total / col("weight")).alias("finish"),
        when(is_eligible, col("size")).otherwise(0).alias("words"),
    )
    mixed_df = _with_running_total(
        materialize(finish_times_df, "finish-times"),
        ["finish", *sort_keys],
        "words",
        "mixed",
    )
    offset = when(expr("words > 0") & (col("mixed") <= budget), expr("mixed - words"))
    grouped_by_row = mixed_df.groupBy(
        "row", "document", "size", "source_size", "target"
    )
    return grouped_by_row.agg(sort_array(collect_list(offset)).alias("offsets"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and where each document occurs in a mix of ``share`` times the total words.

    ``weights`` maps each ``source`` to its weight; unlisted sources get 0. A sequence of weights is
    instead assigned round-robin to the sources in code point order, nulls last.

    Returns one row per input row with ``doc_id``, ``size`` in words, ``source_size``, ``target``
    (the source's word count in an exact mix), ``taken`` (the words this row contributes),
    ``source`` and ``offsets`` (the word offset in the mix of each of its up to ``max_epochs``
    copies). The mix never exceeds the budget, and no source falls short of its target by a whole
    document or more.

    Null sources and ids are treated as ordinary values. Texts with no words are never selected.
    Duplicate rows are queued separately. The result depends on ``seed``, not on row order or
    partitioning. Other columns are ignored.
    """
    return _plan(docs, weights, share, max_epochs, seed).selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * size(offsets) AS taken",
        "document.source",
        "offsets",
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row, with all its columns, as many times as ``plan_mix`` selects it."""
    key_col = unique_column_name(docs, "document")
    offset_col = unique_column_name(docs, "copies")
    plan_df = _plan(docs, weights, share, max_epochs, seed)
    selected_df = plan_df.select(
        col("document").alias(key_col), explode("offsets").alias(offset_col)
    )
    distinct_df = deduplicate_by_key(docs.withColumn(key_col, _document_key()), key_col)
    return distinct_df.join(selected_df, key_col).drop(key_col, offset_col)
