"""Convert raw documents to token ids: filter toxic text, deduplicate, mix sources, then tokenize.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet and read back as the
next stage's ``docs``, so losing an executor recomputes at most part of one stage. Shuffle stages
fill the executor heaps, so the stages that run Python limit their Arrow batch size.
"""

from pyspark.sql import DataFrame, SparkSession

from trackatlas.llm.corpus import read_corpus_table, limit_arrow_batch_size
from trackatlas.llm.exact_dedup import drop_exact_duplicates
from trackatlas.llm.jaccard_join import drop_near_duplicates
from trackatlas.llm.mixing import mix_documents
from trackatlas.llm.queries import SOURCE_WEIGHTS
from trackatlas.llm.sentence_pieces import encode
from trackatlas.llm.toxicity import drop_toxic, train
from trackatlas.sources.scratch import create_output_folder
from trackatlas.sources.tables import write_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on ``labels`` in ``sf_dir``."""
    limit_arrow_batch_size(spark)
    return drop_toxic(docs, train(docs, read_corpus_table(spark, sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the highest document id for each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (similarity >= 0.8), keeping the lowest id per connected component."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources by weight, including each document zero to three times."""
    return mix_documents(docs, SOURCE_WEIGHTS)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mixed corpus into SentencePiece ids."""
    limit_arrow_batch_size(spark)
    return encode(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("jaccard_join", without_near_copies),
    ("mix_sources", mixed),
    ("sentencepiece", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = create_output_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
