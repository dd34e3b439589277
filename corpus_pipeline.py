"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, folder)`` and processes the full output of the previous stage. Every stage except
the last returns exactly the columns of the documents table, dropping any others. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import corpus
from tickloom.llm.corpus import DOCUMENT_COLUMNS
from tickloom.llm.jaccard_join import drop_near_duplicates
from tickloom.llm.language_id import identify_languages, train_language_model
from tickloom.llm.mixing import (
    plan_mix,
    build_linear_schedules,
    restore_positions,
    to_training_order,
)
from tickloom.llm.packing import pack
from tickloom.llm.secret_scan import mask_secrets
from tickloom.llm.tokens import tokenize_and_chunk
from tickloom.session import materialize

MIN_LANGUAGE_SCORE = 0.5

# Limit Arrow batch size: the stages' Python workers stay alive concurrently, each retaining its peak batch memory.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "2m"


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents with no letters or no dominant language, and fill null ``lang`` values with the prediction.

    The model is trained on the documents' own labels, so the result is empty if no document is labelled.
    """
    docs = _select_documents(docs)
    predictions = identify_languages(
        docs, train_language_model(docs), keep=DOCUMENT_COLUMNS
    )
    accepted = predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard >= 80% on five-word shingles), keeping the lowest id per connected component."""
    return drop_near_duplicates(_select_documents(docs), width=5, percent=80)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask every detected secret and update ``n_chars``. Documents without secrets are unchanged."""
    masked = mask_secrets(_select_documents(docs))
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return masked.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return a row for each time the curriculum samples a document, in training order. Drop documents with no words."""
    docs = _select_documents(docs)
    mix_plan = plan_mix(
        docs,
        build_linear_schedules(docs, corpus.SOURCE_WEIGHTS),
        corpus.word_count("text"),
        budget=corpus.MIX_BUDGET,
        max_epochs=corpus.MAX_EPOCHS,
        keep=DOCUMENT_COLUMNS,
    )
    return to_training_order(mix_plan, DOCUMENT_COLUMNS).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and chunk each row, then assign every chunk to a sequence. A document sampled twice is packed twice.

    Each chunk keeps its token ``ids``, which :func:`tickloom.llm.packing.assemble_sequences` concatenates.
    Training on the sequences by ascending ``sequence_position`` follows the order in which the rows were stored.
    """
    samples = restore_positions(_select_documents(docs), ("doc_id", "text"))
    capacity = corpus.SEQUENCE_TOKENS
    chunks = tokenize_and_chunk(
        samples,
        corpus.default_tokenizer(),
        capacity=capacity,
        end_id=corpus.END_OF_DOCUMENT,
        keep=("doc_id", "position"),
    )
    # Half of each token id's bytes are zero, and Zstandard compresses them to about two thirds of the Snappy size.
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")),
        capacity,
        position="position",
        codec="zstd",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("jaccard_join", keep_one_of_each_class),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus folder, materialising each result in shared scratch space."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_documents(docs: DataFrame) -> DataFrame:
    conf = docs.sparkSession.conf
    conf.set(ARROW_BATCH_SETTING, conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES))
    return corpus.repartition_if_small(docs.select(*DOCUMENT_COLUMNS))
