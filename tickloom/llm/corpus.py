"""Corpus readers and settings for the predefined pipelines. A corpus has one Parquet file or directory per table."""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.files import SharedPath

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<double>",
    "pages": "page_id long, url string, html string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SMALL_TABLE_BYTES = 2**25

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return repartition_if_small(
        spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores only if the input is a single small file, which would otherwise use one task."""
    spark, files = df.sparkSession, df.inputFiles()
    if (
        len(files) == 1
        and SharedPath(spark, unquote(files[0])).size() < SMALL_TABLE_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE vocabulary under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_count(text: str | Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )
