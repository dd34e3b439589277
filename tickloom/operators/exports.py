"""Collector exports: dumps of a collector's own database, used to backfill the tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import format_iso, parse_iso, utc_date
from tickloom.functions.validity import tick_rejection_reason
from tickloom.operators.lookup import look_up
from tickloom.operators.selection import split_by_keys
from tickloom.operators.series import Series
from tickloom.operators.tuning import with_pushdown_barrier
from tickloom.schemas import TICK_COLUMNS, TICK_KEY
from tickloom.session import materialize


def normalise_timestamps(exports: DataFrame) -> DataFrame:
    """Return each line's time as a timestamp, a canonical UTC string and a UTC date; all null if unparseable."""
    return _parse_timestamps(exports).select(
        "line_id",
        "observed_at",
        format_iso("observed_at").alias("iso_text"),
        utc_date("observed_at").alias("observed_date"),
    )


def exported_ticks(exports: DataFrame) -> DataFrame:
    """Convert export lines to ticks, using the line id as the tick id. Unparseable timestamps become null."""
    return (
        _parse_timestamps(exports)
        .withColumnRenamed("line_id", "id")
        .select(*TICK_COLUMNS, "export_id")
    )


def assign_tick_ids(ticks: DataFrame, first_id: int) -> DataFrame:
    """Assign exported ticks sequential ids from ``first_id`` in line order, keeping the old id as ``line_id``."""
    numbered = (
        Series(ticks.withColumnRenamed("id", "line_id"), [], ["line_id"])
        .numbered("id")
        .rows
    )
    return numbered.withColumn("id", F.col("id") + (first_id - 1)).select(
        *ticks.columns, "line_id"
    )


def find_invalid_lines(exports: DataFrame) -> DataFrame:
    """Return the raw lines that fail tick validation, with the rejection ``reason``."""
    invalid = (
        _parse_timestamps(exports)
        .withColumn("reason", tick_rejection_reason())
        .filter(F.col("reason").isNotNull())
    )
    return invalid.withColumn("observed_at", F.col("as_written")).select(
        *exports.columns, "reason"
    )


def validate_exports(incoming: DataFrame) -> DataFrame:
    """Count each export's rows and those missing a required value. It is ``accepted`` only if all are complete."""
    price = F.col("price_usd")
    is_incomplete = (
        F.col("asset").isNull()
        | price.isNull()
        | F.isnan(price)
        | F.col("observed_at").isNull()
    )
    counts = incoming.groupBy("export_id").agg(
        F.count("*").alias("offered_rows"),
        F.count_if(is_incomplete).alias("faulty_rows"),
    )
    return counts.withColumn("accepted", F.col("faulty_rows") == 0)


def merge_ticks(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` ticks, which must be unique by asset and timestamp, into the stored ticks.

    ``merge_action`` records whether an incoming tick was ``inserted``, or ``updated`` or ``confirmed`` the stored
    price. Other stored rows are unchanged, and very few of them are shuffled. Both sides should be materialized:
    a small backfill is broadcast; otherwise, keys with many stored duplicates are salted.
    """
    key_cols = list(TICK_KEY)
    updates = incoming.select(
        F.struct(*key_cols).alias("key"),
        F.struct("price_usd", "export_id").alias("offer"),
    )
    action = F.when(
        F.col("offer.price_usd") == F.col("price_usd"), "confirmed"
    ).otherwise("updated")
    update_exprs = {
        "price_usd": F.coalesce("offer.price_usd", "price_usd"),
        "export_id": F.coalesce("offer.export_id", "export_id"),
        "merge_action": F.when(
            F.col("offer").isNull(), F.col("merge_action")
        ).otherwise(action),
    }
    matched, unmatched = split_by_keys(stored, incoming.select(*key_cols))
    matched = materialize(matched, "contested-ticks")
    updated = look_up(
        matched.withColumn("key", F.struct(*key_cols)), updates, "key", "left"
    )
    updated = updated.withColumns(update_exprs).select(*stored.columns)
    existing_keys = matched.select(*key_cols).distinct()
    inserted = incoming.join(existing_keys, key_cols, "left_anti").withColumn(
        "merge_action", F.lit("inserted")
    )
    return unmatched.union(updated).unionByName(inserted, allowMissingColumns=True)


def _parse_timestamps(exports: DataFrame) -> DataFrame:
    lines = exports.withColumnRenamed("observed_at", "as_written")
    return with_pushdown_barrier(lines, observed_at=parse_iso("as_written"))
