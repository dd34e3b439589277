"""Plans for ingesting data into the warehouse and reading it back."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import nullcontext
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.ingest import ingest_folder
from tickloom.jobs.load import append_exports, load_tables
from tickloom.operators import exports, quotes
from tickloom.operators.quality import collectors
from tickloom.operators.ticks import format_for_display
from tickloom.plans.support import INGESTED_COLUMNS, landed, create_scratch_warehouse
from tickloom.schemas import TICK_COLUMNS, TREND_COLUMNS
from tickloom.session import materialize
from tickloom.sources import jdbc, landing
from tickloom.sources.datasets import Dataset


def warehouse_init(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the three main tables, rerun warehouse setup, and return stored and rejected row counts."""
    warehouse = create_scratch_warehouse(spark)
    rejected_counts = load_tables(warehouse, Dataset(spark, sf_dir).as_warehouse)
    warehouse.set_up()
    counts = (
        warehouse.count_rows(table_name).withColumn(
            "rejected_rows", F.lit(rejected_count).cast("bigint")
        )
        for table_name, rejected_count in rejected_counts.items()
    )
    return reduce(DataFrame.unionByName, counts).withColumnRenamed(
        "row_count", "stored_rows"
    )


def snapshot_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read snapshots from JSON Lines files in a landing directory."""
    return landing.read_snapshots(spark, landed(Dataset(spark, sf_dir).snapshots))


def quote_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten snapshots into ticks without storing them."""
    return quotes.quoted_ticks(
        quotes.read_quotes(Dataset(spark, sf_dir).snapshots)
    ).select(*INGESTED_COLUMNS)


def ingest_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all snapshots into an empty warehouse, and return the stored ticks."""
    warehouse = create_scratch_warehouse(spark)
    ingest_folder(warehouse, landed(Dataset(spark, sf_dir).snapshots))
    return warehouse.ticks.read().select(*INGESTED_COLUMNS)


def missing_assets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find requested assets with no price in an otherwise valid response."""
    return quotes.missing_assets(quotes.read_quotes(Dataset(spark, sf_dir).snapshots))


def feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report retries, throttling and lost polls per collector."""
    return collectors.feed_health(quotes.read_quotes(Dataset(spark, sf_dir).snapshots))


def poll_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of expected polls that returned a price, per collector, asset and day."""
    return collectors.poll_completeness(
        quotes.read_quotes(Dataset(spark, sf_dir).all_snapshots)
    )


def feed_price_deviation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each collector's price deviation from the median across collectors."""
    return collectors.feed_price_deviation(
        quotes.read_quotes(Dataset(spark, sf_dir).all_snapshots)
    )


def currency_mixups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find assets with non-USD quotes that ingestion would store as USD prices."""
    return collectors.find_currency_mismatches(
        quotes.read_quotes(Dataset(spark, sf_dir).snapshots)
    )


def tick_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the asset, price and timestamp of every stored tick, sorted by asset and timestamp."""
    ticks = format_for_display(Dataset(spark, sf_dir).ticks)
    return ticks.orderBy("asset", "observed_at", "id").drop("id")


def tick_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the ticks that have all required values to an empty tick table, and read them back."""
    warehouse = create_scratch_warehouse(spark)
    load_tables(warehouse, {"raw_prices": Dataset(spark, sf_dir).ticks})
    return warehouse.ticks.read().select(*TICK_COLUMNS)


def trend_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the trend rows that have all required values to an empty trend table, and read them back."""
    warehouse = create_scratch_warehouse(spark)
    load_tables(warehouse, {"trend_metrics": Dataset(spark, sf_dir).trends})
    return warehouse.trends.read().select(*TREND_COLUMNS)


def jdbc_scan(
    spark: SparkSession,
    sf_dir: str,
    url: str | None = None,
    table: str = "raw_prices",
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the ticks to a JDBC table and read them back in parallel.

    If ``url`` is omitted, a local session uses an embedded database. On a cluster, ``url`` is required.
    """
    with (
        nullcontext(jdbc.Database(url, properties or {}))
        if url
        else jdbc.embedded_database(spark)
    ) as database:
        jdbc.write_ticks(Dataset(spark, sf_dir).ticks, database, table)
        return materialize(jdbc.read_ticks(spark, database, table), "database-ticks")


def iso_timestamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the exports' timestamp strings into timestamps, canonical strings and dates."""
    return exports.normalise_timestamps(Dataset(spark, sf_dir).exports)


def require_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append exports to an empty tick table, accepting or rejecting each in full, and return the outcomes."""
    return append_exports(
        create_scratch_warehouse(spark), Dataset(spark, sf_dir).exports
    )
