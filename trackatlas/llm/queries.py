"""Named queries that apply each corpus operator to a full table in a data directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from trackatlas.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    mixing,
    sentence_pieces,
    sharding,
    substring_dedup,
    token_counts,
    top_k,
    toxicity,
)
from trackatlas.llm.corpus import read_corpus_table, text_digest, text_or_empty
from trackatlas.sources.scratch import create_output_folder

# These weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def equivalent_sql(name: str) -> str:
    """Return a query's independent DuckDB reference SQL, which reads views named after tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages and return word counts and a digest of each cleaned text."""
    cleaned_df = substring_dedup.remove_repeated_passages(
        _documents(spark, data_dir), window=20
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", text_digest().alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every twentieth embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize_embedding(col("embedding"), 64).alias("vector")
    )
    return top_k.top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (word 5-gram Jaccard >= 0.8)."""
    return jaccard_join.similarity_classes(_documents(spark, data_dir)).drop(
        "text_sha256"
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-best SentencePiece encodings and whether the best round-trips."""
    return sentence_pieces.encode(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with profiles fitted without the 20% ``held_out`` split."""
    docs = _documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    predictions_df = language_id.identify_languages(
        docs, language_id.fit_profiles(docs.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size and retained id of its exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(
        _documents(spark, data_dir), create_output_folder(spark, "text-index")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% ``held_out`` labels."""
    docs = _documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = toxicity.train(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix of up to 3 epochs."""
    return mixing.plan_mix(_documents(spark, data_dir), SOURCE_WEIGHTS).drop("offsets")


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each document in 40 byte-balanced shards, clustered by source, language and size."""
    balance_by = "bytes"
    output_dir = create_output_folder(spark, "shards")
    return sharding.write_shards(
        _documents(spark, data_dir), output_dir, shards=40, law=balance_by
    ).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit(balance_by).alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and BPE tokens, and flag those over a 1,024-token context."""
    counts = token_counts.count_tokens(_documents(spark, data_dir))
    return counts.withColumn("over_limit", col("n_tokens") > 1024)
