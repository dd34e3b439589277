"""Small corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.corpus import SCHEMAS

# Null, empty, whitespace only, a single word, a non-ASCII space, and characters outside the Basic Multilingual Plane.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "no break here",
    "\U0001f600 smile \U0001f600 İ ß",
]
CONFLICTING_COLUMNS = "row key node size score length offset kept_columns site digest candidates secrets positions _salt".split()


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, num_partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build documents from (id, text) tuples, adding columns whose names collide with those the operators use."""
    doc_rows = [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in rows
    ]
    return with_conflicting_columns(make_df(spark, doc_rows, SCHEMAS["documents"]))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def numbered(texts: Sequence[str | None]) -> list[tuple[int | None, str | None]]:
    """Assign ids to the texts, then append two copies of the last row: an exact duplicate and one with a null id."""
    rows = list(enumerate(texts))
    return [*rows, rows[-1], (None, texts[-1])]


def stored(dataset_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{dataset_dir}/{table}.parquet").to_pylist()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghijklmnop", k=rng.randint(2, 11))) for _ in range(count)
    ]


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession.sql("EXPLAIN SELECT * FROM {rows}", rows=df).first()[0]
