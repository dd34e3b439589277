"""Predefined jobs that take ``(spark, folder)`` and apply one operator to a full table in a corpus folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import corpus, pii_labelers, secret_scan
from tickloom.llm.corpus import read_table
from tickloom.llm.jaccard_join import find_similarity_components
from tickloom.llm.language_id import identify_languages, train_language_model
from tickloom.llm.mixing import plan_mix, build_linear_schedules
from tickloom.llm.packing import pack
from tickloom.llm.pii import find_personal_data
from tickloom.llm.spans import format_spans
from tickloom.llm.style_tree import extract_main_text
from tickloom.llm.text_quality import fit_log_ratios, score_quality
from tickloom.llm.tokens import tokenize_and_chunk
from tickloom.llm.vector_search import quantize, top_inner_products
from tickloom.llm.warc import read_records, write_archives
from tickloom.operators.lookup import broadcast_if_small
from tickloom.session import materialize, new_scratch_path


def nearest_vectors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Find the top ``k`` neighbours of every hundredth embedding by inner product, after quantizing to 1/1024."""
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "embedding", quantize(F.col("embedding"), 1024)
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the placement of each document chunk in sequences of 1,024 tokens."""
    return build_packing_manifest(
        read_table(spark, folder, "documents"), tokenizer_file
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_file: str | None = None, position: str | None = None
) -> DataFrame:
    """Tokenize, chunk and pack documents. A checksum replaces each chunk's token IDs to avoid shuffling them."""
    tokenizer_path = tokenizer_file or corpus.default_tokenizer()
    capacity = corpus.SEQUENCE_TOKENS
    passthrough_columns = ("doc_id", position) if position else ("doc_id",)
    chunks = tokenize_and_chunk(
        docs,
        tokenizer_path,
        capacity=capacity,
        end_id=corpus.END_OF_DOCUMENT,
        keep=passthrough_columns,
    )
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        capacity,
        position=position,
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the secrets in each document, including counts of likely live secrets and widely copied examples."""
    secrets = F.col("secrets")
    base_spans = F.filter(
        secrets, lambda secret: secret["kind"].isin(*secret_scan.BASE_KINDS)
    )
    summary = _span_summary(
        secrets, base_spans, secret_scan.BASE_KINDS
    ) + _count_by_value(secrets, "verdict", ("live", "example"))
    return secret_scan.scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *summary
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the PII spans in each document."""
    spans = F.col("personal_data")
    summary = _span_summary(
        spans, F.filter(spans, lambda span: span["is_base"]), pii_labelers.BASE_KINDS
    )
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *summary
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document against a reference set of those labelled high quality and not flagged as toxic."""
    docs = read_table(spark, folder, "documents")
    reference_ids = (
        read_table(spark, folder, "labels")
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )
    return score_quality(
        docs,
        fit_log_ratios(
            docs, docs.join(broadcast_if_small(reference_ids), "doc_id", "left_semi")
        ),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents into connected components at 90% Jaccard similarity of three-word shingles."""
    return find_similarity_components(
        read_table(spark, folder, "documents"), width=3, percent=90
    )


def archived_pages(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record's metadata.

    For response records, the size and digest are computed from the payload that was read back.
    """
    archive_folder = archive_folder or new_scratch_path(spark, "warc")
    index = write_archives(
        read_table(spark, folder, "pages"), archive_folder, datetime.now(UTC)
    )
    return read_records(index, archive_folder).select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, ordered by first use in training."""
    docs = read_table(spark, folder, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", corpus.word_count("text").alias("size")),
        "sizes",
    )
    schedules = build_linear_schedules(sizes, corpus.SOURCE_WEIGHTS)
    mix_plan = plan_mix(
        sizes,
        schedules,
        F.col("size"),
        budget=corpus.MIX_BUDGET,
        max_epochs=corpus.MAX_EPOCHS,
    )
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    mix_plan = mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "positions"
    )
    return mix_plan.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, excluding the third marked ``held_out`` from model training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 3 <=> 1")
    )
    return identify_languages(
        docs,
        train_language_model(docs.filter(~F.col("held_out"))),
        keep=("doc_id", "held_out"),
    )


def _span_summary(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return per-kind counts and a checksum of the base spans for comparing scans, plus a formatted list of all spans."""
    return [
        *_count_by_value(base_spans, "kind", kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _count_by_value(spans: Column, field: str, values: Sequence[str]) -> list[Column]:
    field_values = spans[field]
    return [
        (F.size(field_values) - F.size(F.array_remove(field_values, value)))
        .cast("long")
        .alias(f"n_{value}")
        for value in values
    ]
