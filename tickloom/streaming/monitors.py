"""Streaming jobs that monitor data quality and collector health."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, HOUR, floor_time, add_duration, utc_date
from tickloom.functions.validity import has_bad_asset, has_bad_price
from tickloom.operators.lookup import look_up
from tickloom.operators.quality.outages import OUTAGE_GAP, failed_requests, feed_outages
from tickloom.operators.tuning import prepare_for_skew_join
from tickloom.schemas import TICK_KEY
from tickloom.session import cached, run_concurrently, working_copy
from tickloom.sources.tables import Table, TableSpec
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.ingest import keys_seen_before
from tickloom.streaming.runner import SNAPSHOT_FEED, TICK_FEED, StreamingJob

FAULT_COUNTS = ("bad_assets", "bad_prices", "duplicate_keys")

HOURLY_FAULTS = TableSpec(
    "hourly_tick_faults",
    "hour_start timestamp, ticks bigint, bad_assets bigint, bad_prices bigint, duplicate_keys bigint, "
    "passed boolean",
)
SEEN_KEYS = TableSpec(
    "seen_tick_keys", "asset string, observed_at timestamp", dated_by="observed_at"
)

FAILED_REQUESTS = TableSpec(
    "failed_requests",
    "snapshot_id bigint, feed_id bigint, poll_id bigint, observed_at timestamp",
    dated_by="observed_at",
)
# Partitioned by end time, so an ongoing outage is in a recent partition regardless of when it started.
FEED_OUTAGES = TableSpec(
    "feed_outages",
    "feed_id bigint, started_at timestamp, ended_at timestamp, failures bigint, polls bigint",
    dated_by="ended_at",
)


def tick_monitor() -> StreamingJob:
    """Count bad assets, bad prices and duplicate keys per hour, including duplicates across batches."""
    return StreamingJob("tick-monitor", TICK_FEED, _update_fault_counts)


def outage_monitor(gap: timedelta = OUTAGE_GAP) -> StreamingJob:
    """Sessionize each collector's failed requests into outages. Late failures can extend or merge existing outages."""
    return StreamingJob(
        "outages", SNAPSHOT_FEED, partial(_update_outages, gap=gap), failed_requests
    )


def _update_fault_counts(warehouse: Warehouse, batch: DataFrame, load_id: str) -> None:
    seen_keys_table = warehouse.table(SEEN_KEYS)
    deltas_df = _compute_fault_deltas(
        batch, keys_seen_before(seen_keys_table, batch, load_id)
    )

    def merge_counts(existing_df: DataFrame) -> DataFrame:
        by_hour = existing_df.unionByName(deltas_df, allowMissingColumns=True).groupBy(
            "hour_start"
        )
        counts_df = by_hour.agg(
            *(F.sum(name).alias(name) for name in ("ticks", *FAULT_COUNTS))
        )
        return counts_df.withColumn(
            "passed", (F.greatest(*FAULT_COUNTS) == 0) & F.col("hour_start").isNotNull()
        )

    run_concurrently(
        warehouse.spark,
        lambda: seen_keys_table.append(batch, load_id),
        lambda: warehouse.table(HOURLY_FAULTS).rewrite(merge_counts, load_id=load_id),
    )


def _compute_fault_deltas(batch: DataFrame, seen_keys_df: DataFrame) -> DataFrame:
    """Compute per-key increments to the hourly counts. Each duplicate key is counted only once."""
    is_new = F.col("is_new")
    key_counts_df = (
        batch.withColumn("is_new", F.lit(True))
        .unionByName(
            seen_keys_df.withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )
        .groupBy(*TICK_KEY)
        .agg(
            F.count_if(is_new).alias("ticks"),
            F.count_if(~is_new).alias("earlier"),
            F.count_if(is_new & has_bad_asset()).alias("bad_assets"),
            F.count_if(is_new & has_bad_price()).alias("bad_prices"),
        )
    )
    is_new_duplicate = (F.col("earlier") < 2) & (F.col("earlier") + F.col("ticks") >= 2)
    return key_counts_df.withColumns(
        {
            "hour_start": floor_time("observed_at", HOUR),
            "duplicate_keys": is_new_duplicate.cast("bigint"),
        }
    )


def _update_outages(
    warehouse: Warehouse, batch: DataFrame, load_id: str, gap: timedelta
) -> None:
    failure_table = warehouse.table(FAILED_REQUESTS)
    outage_table = warehouse.table(FEED_OUTAGES)
    if not outage_table.has_finished(load_id):
        with cached(batch) as new_failures_df:
            failure_table.append(new_failures_df.distinct(), load_id)
            _recompute_outages(
                outage_table, failure_table, new_failures_df, load_id, gap
            )


def _recompute_outages(
    outage_table: Table,
    failure_table: Table,
    new_failures_df: DataFrame,
    load_id: str,
    gap: timedelta,
) -> None:
    """Recompute outages around the new failures and rewrite only the partitions whose outages changed."""
    first_day = new_failures_df.agg(utc_date(F.min("observed_at"))).first()[0]
    if first_day is None:
        return
    affected_df = _find_adjacent_outages(
        outage_table.read(
            [day for day in outage_table.days() if first_day - day < DAY + gap]
        ),
        new_failures_df,
        gap,
    )
    boundaries_df = affected_df.select(
        "feed_id", F.explode(F.array("started_at", "ended_at"))
    )
    with working_copy(
        _get_failure_time_ranges(
            new_failures_df.select("feed_id", "observed_at").union(boundaries_df)
        ),
        "outage-spans",
    ) as ranges_df:
        start_date, end_date = ranges_df.agg(
            utc_date(F.min("since")), utc_date(F.max("until"))
        ).first()
        failures_df = failure_table.read(
            [day for day in failure_table.days() if start_date <= day <= end_date]
        )
        failures_df = look_up(
            failures_df, ranges_df, "feed_id", "inner", salt="snapshot_id"
        )
        recomputed_df = feed_outages(
            failures_df.filter(
                F.col("observed_at").between(F.col("since"), F.col("until"))
            ),
            gap,
        )
        signed_df = recomputed_df.withColumn("sign", F.lit(1)).unionByName(
            affected_df.withColumn("sign", F.lit(-1))
        )
        diff_df = (
            signed_df.groupBy(*affected_df.columns)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )
        with working_copy(diff_df, "outage-changes") as changes_df:
            outage_table.rewrite(
                lambda existing_df: existing_df.join(
                    changes_df, ["feed_id", "started_at"], "left_anti"
                ),
                outage_table.days_of(changes_df),
                load_id,
                adding=changes_df.filter("sign > 0"),
            )


def _get_failure_time_ranges(failures_df: DataFrame) -> DataFrame:
    return failures_df.groupBy("feed_id").agg(
        F.min("observed_at").alias("since"), F.max("observed_at").alias("until")
    )


def _find_adjacent_outages(
    outages_df: DataFrame, new_failures_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the outages within ``gap`` of the time range of their collector's new failures."""
    is_within_gap = (add_duration("ended_at", gap) >= F.col("since")) & (
        add_duration("started_at", -gap) <= F.col("until")
    )
    return (
        outages_df.join(
            prepare_for_skew_join(_get_failure_time_ranges(new_failures_df)), "feed_id"
        )
        .filter(is_within_gap)
        .select(*outages_df.columns)
    )
