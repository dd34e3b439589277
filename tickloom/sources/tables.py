"""Parquet tables with a declared schema, required columns and idempotent writes.

Spark's commit protocol already handles executor failures. This module handles restarts of the whole job:
a write with a ``load_id`` is applied exactly once, no matter how often it is retried.
Parquet has no isolation between writers, so keep one writer per table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tickloom.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    timestamp_literal,
    interval_number,
    is_in_dates,
    start_of_day,
    utc_date,
)
from tickloom.operators.selection import split_by_keys
from tickloom.operators.tuning import estimate_shuffle_tasks
from tickloom.schemas import ROW_ADDRESS_COLUMN
from tickloom.session import series_settings, run_concurrently
from tickloom.sources.files import SharedPath, WorkFolder, compact_writer

DAY_COLUMN = "day"
HOUR_COLUMN = "hour"
WHOLE_DAY = -1  # sentinel hour partition in which batch jobs store a full day
LOAD_COLUMN = "load_id"
BOOKKEEPING = (LOAD_COLUMN, DAY_COLUMN, HOUR_COLUMN)
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Writes rebalance by day to avoid small files. Set this to "false" to skip the shuffle; each task then writes one file
# per day it holds. Either way, files are sorted by asset and time, which enables data skipping on asset filters.
CLUSTER_SETTING = "spark.tickloom.clusterWritesByDay"
MIN_FILE_ROWS = 5_000  # average rows per file at which rebalancing is no longer worth a full shuffle

# UTC dates, with None for the null partition. In hourly tables, a datetime selects the hour starting at that time.
Days = Collection[date | datetime | None]


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema. If ``dated_by`` is set, the table is partitioned by the UTC date of that column.

    With ``has_hours``, streaming writes also partition by hour, so a correction does not rewrite the whole day.
    """

    name: str
    columns: str
    dated_by: str | None = None
    required: tuple[str, ...] = ()
    has_hours: bool = False


class Table:
    """A Parquet table defined by ``spec`` and stored in its own directory under ``location``.

    Streaming jobs set ``streamed``. A stream is the table's only writer, so the maximum id can be cached.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        *,
        streamed: bool = False,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = SharedPath(spark, location) / spec.name
        self._loads = SharedPath(spark, location) / "_loads" / spec.name
        self._stages = SharedPath(spark, location) / "_staged" / spec.name
        self._streamed, self._greatest_id = streamed, None

    @property
    def partition_fields(self) -> list[StructField]:
        """The table's partition columns."""
        fields = [
            StructField(DAY_COLUMN, DateType()),
            StructField(HOUR_COLUMN, IntegerType()),
        ]
        return fields[: bool(self.spec.dated_by) + self.spec.has_hours]

    @cached_property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self.spec.columns)

    def create(self) -> None:
        """Create the table if it does not exist, by writing one empty file with its schema."""
        if not self.path.exists():
            self._write_nothing(
                self.path / self._leaf(None) if self.spec.dated_by else self.path,
                "ignore",
            )

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the table, optionally limited to ``days``. Returns an empty DataFrame if the table does not exist."""
        return self._scan(days).drop(*BOOKKEEPING)

    def read_dated(self) -> DataFrame:
        """Read the table with its ``day`` column, which can be filtered on for partition pruning."""
        return self._scan(None).drop(LOAD_COLUMN, HOUR_COLUMN)

    def read_addressed(self) -> DataFrame:
        """Like :meth:`read_dated`, with a ``row_address`` derived from each row's file name and row index."""
        address = (
            F.expr("xxhash64(_metadata.file_name) ^ _metadata.row_index")
            if self.path.exists()
            else F.lit(0)
        )
        return (
            self._scan(None)
            .withColumn(ROW_ADDRESS_COLUMN, address)
            .drop(LOAD_COLUMN, HOUR_COLUMN)
        )

    def read_before(self, load_id: str, days: Days | None = None) -> DataFrame:
        """Read the table, excluding rows appended by a previous attempt of this load."""
        return (
            self._scan(days)
            .filter(~F.col(LOAD_COLUMN).eqNullSafe(load_id))
            .drop(*BOOKKEEPING)
        )

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows appended by one load. File statistics let the scan skip other loads."""
        return self._scan(None).filter(F.col(LOAD_COLUMN) == load_id).drop(*BOOKKEEPING)

    def days(self) -> set[date | None]:
        """List the existing date partitions without reading their data."""
        return _list_partition_dates(self.path)

    def days_of(self, rows: DataFrame) -> list[date | None] | None:
        """Return the distinct partition dates of ``rows``, or None if the table is not partitioned."""
        if self.spec.dated_by is None:
            return None
        return [row[0] for row in rows.select(self._day()).distinct().collect()]

    def hours_of(self, rows: DataFrame) -> set[date | datetime]:
        """Return the hour partitions of ``rows``, whose timestamps must be non-null.

        If a batch job stored a day as a single partition, its date is returned instead of its hours.
        """
        epoch_hours = (
            rows.select(interval_number(self._time(), HOUR)).distinct().collect()
        )
        hours = [
            start_of_day(EPOCH) + epoch_hour * HOUR for (epoch_hour,) in epoch_hours
        ]
        whole_days = [
            day
            for day in {hour.date() for hour in hours}
            if (self.path / self._leaf(day)).exists()
        ]
        if whole_days:
            whole_days = self.days_of(
                self._scan(whole_days).filter(F.col(HOUR_COLUMN) == WHOLE_DAY)
            )
        return {hour.date() if hour.date() in whole_days else hour for hour in hours}

    def would_scatter(self, rows: DataFrame, *, shuffled: bool = False) -> bool:
        """Return whether writing ``rows`` without rebalancing would create small files. Scans their timestamps.

        With ``shuffled``, estimate for rows with the same timestamps, spread across all tasks by a shuffle on asset.
        """
        if self.spec.dated_by is None:
            return False
        file_key = F.xxhash64(
            self._day(), self._hour(), F.lit(0) if shuffled else F.spark_partition_id()
        ).alias("file")
        with series_settings(rows.sparkSession):
            row_count, file_count = (
                rows.select(file_key)
                .agg(F.count("*"), F.approx_count_distinct("file"))
                .first()
            )
        return row_count < MIN_FILE_ROWS * file_count * (
            estimate_shuffle_tasks(self.spark, row_count) if shuffled else 1
        )

    def first_free_id(self, load_id: str | None = None) -> int:
        """Return an id above the stored maximum. A load that has already written rows gets the same id on retry."""
        id_marker = self._marker(load_id, "first-id") if load_id else None
        self.recover()
        if id_marker and id_marker.names() and not self.read_load(load_id).isEmpty():
            return max(map(int, id_marker.names()))
        if self._greatest_id is None or not self._streamed:
            self._greatest_id = (
                self.path.exists() and self.read().agg(F.max("id")).first()[0]
            ) or 0
        if id_marker:
            (id_marker / str(self._greatest_id + 1)).touch()
        return self._greatest_id + 1

    def first_id_since(self, run_id: str) -> int:
        """Return the first id allocated to a run, so it can identify the rows it added even after a restart."""
        return min(
            map(
                int,
                self._marker(run_id, "first-id").names()
                or [self.first_free_id(run_id)],
            )
        )

    def has_finished(self, load_id: str | None) -> bool:
        """Recover any interrupted rewrite, then return whether this load has completed."""
        self.recover()
        return load_id is not None and self._marker(load_id, "done").exists()

    def checked(self, rows: DataFrame) -> DataFrame:
        """Cast new rows to the schema and add checks that fail the write if a required column is null or NaN.

        Input without an ``id`` column is accepted; the write assigns ids above the stored maximum.
        """

        def build_not_null_expr(field: StructField) -> str:
            value = (
                f"nanvl({field.name}, NULL)"
                if isinstance(field.dataType, DoubleType)
                else field.name
            )
            return f"coalesce({value}, raise_error('{self.spec.name}.{field.name} requires a value')) {field.name}"

        required = {
            name for name in self.spec.required if name != "id" or name in rows.columns
        }
        return self._conformed(rows).selectExpr(
            *(
                build_not_null_expr(f) if f.name in required else f.name
                for f in self.schema
            )
        )

    def append(
        self, rows: DataFrame, load_id: str | None = None, *, gather: bool = True
    ) -> int:
        """Append rows and return the number written. A missing required value fails the whole write.

        Set ``gather=False`` to skip the rebalance shuffle when each task already holds only a few days.
        """
        if self.has_finished(load_id):
            return 0
        first_id = self._first_id_for(rows)
        rows = self.checked(rows)
        if load_id is not None:
            start_marker = self._marker(load_id, "started")
            if start_marker.exists():
                written_df = self.read_load(load_id)
                rows = rows.exceptAll(
                    written_df
                    if first_id is None
                    else self._conformed(written_df.drop("id"))
                )
            start_marker.touch()
        row_count, _ = self._write(
            rows, "append", load_id=load_id, first_id=first_id, gather=gather
        )
        self._finish(load_id)
        return row_count

    def append_missing(self, rows: DataFrame) -> int:
        """Append only the rows not already in the table, so repeating the call is a no-op."""
        if self.path.exists():
            rows = self._conformed(rows).exceptAll(self.read(self.days_of(rows)))
        return self.append(rows)

    def adopt(self, rows: DataFrame) -> int:
        """Append rows migrated from another system without validating required columns."""
        self.recover()
        row_count, _ = self._write(self._conformed(rows), "append")
        return row_count

    def replace(
        self, rows: DataFrame, days: Days | None = None, load_id: str | None = None
    ) -> int:
        """Overwrite the table, or only ``days``, and return the row count. ``rows`` must not read from this table."""
        if self.has_finished(load_id):
            return 0
        row_count = self._overwrite(
            self._within(self.checked(rows), days),
            self._leaves(days),
            self._first_id_for(rows),
        )
        self._finish(load_id)
        return row_count

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Days | None = None,
        load_id: str | None = None,
        *,
        adding: DataFrame | None = None,
    ) -> int:
        """Rewrite the table, or only ``days``, by applying ``transform`` and inserting the rows in ``adding``.

        Required columns are validated only for new rows. The full result is staged before any existing data is
        overwritten. If the job stops while publishing, the next write completes the publish first, so no row
        is lost and no change is applied twice.
        """
        if self.has_finished(load_id) or (days is not None and not days):
            return 0
        load_id = load_id or uuid.uuid4().hex
        staging_dir = WorkFolder(self._stages, load_id)
        try:
            updated_df = self._conformed(transform(self.read(days)))
            if adding is not None:
                updated_df = updated_df.union(
                    self._arranged(self.checked(adding), self._first_id_for(adding))
                )
            with series_settings(updated_df.sparkSession):
                compact_writer(self._within(updated_df, days)).parquet(
                    str(staging_dir / "rows")
                )
        except Exception:
            staging_dir.discard()
            raise
        (staging_dir / "outdated").write_lines(self._leaves(days))
        (staging_dir / "ready").touch()
        row_count = self._publish(staging_dir, load_id)
        staging_dir.discard()
        return row_count

    def upsert(
        self, updates_df: DataFrame, key: Sequence[str], load_id: str | None = None
    ) -> None:
        """Upsert ``updates_df`` by ``key``, rewriting only the partitions that the updates fall in."""

        def drop_matched_rows(existing_df: DataFrame) -> DataFrame:
            candidates_df, unmatched_df = split_by_keys(
                existing_df, self._conformed(updates_df).select(*key)
            )
            return unmatched_df.unionByName(
                candidates_df.join(updates_df, list(key), "left_anti")
            )

        self.recover()
        days = (
            self.hours_of(updates_df)
            if self._writes_hours
            else self.days_of(updates_df)
        )
        self.rewrite(drop_matched_rows, days, load_id, adding=updates_df)

    def recover(self) -> None:
        """Publish any rewrite that was fully staged before its job was interrupted."""
        for staging_dir, load_id in self._unpublished():
            self._publish(staging_dir, load_id)

    def _unpublished(self) -> list[tuple[SharedPath, str]]:
        staged_loads = (
            (self._stages / name, WorkFolder.label_of(name))
            for name in self._stages.names()
        )
        return [
            (staging_dir, load_id)
            for staging_dir, load_id in staged_loads
            if (staging_dir / "ready").exists()
            and not self._marker(load_id, "done").exists()
        ]

    def _scan(self, days: Days | None) -> DataFrame:
        if self._unpublished():
            raise RuntimeError(
                f"{self.path} is half rewritten; if the job that changes it has stopped, run it again"
            )
        fields = [
            *self.schema,
            StructField(LOAD_COLUMN, StringType()),
            *self.partition_fields,
        ]
        # Pass explicit partition paths to avoid listing all of the table's files on every micro-batch.
        dates = {day.date() if isinstance(day, datetime) else day for day in days or ()}
        folders = (
            [self.path]
            if days is None
            else [self.path / _format_partition_folder(day) for day in dates]
        )
        existing_paths = sorted(str(folder) for folder in folders if folder.exists())
        if not existing_paths:
            return _cast_to_schema(self.spark.range(0).limit(0).select(), fields)
        rows = (
            self.spark.read.schema(StructType(fields))
            .option("basePath", str(self.path))
            .parquet(*existing_paths)
        )
        if dates >= set(days or ()):
            return rows
        return rows.filter(
            _build_partition_filter(F.col(DAY_COLUMN), F.col(HOUR_COLUMN), days)
        )

    @property
    def _writes_hours(self) -> bool:
        return self.spec.has_hours and self._streamed

    def _time(self) -> Column:
        """Clamp the partition timestamp to ``datetime.min``: with an unset clock, a window can start before year 1."""
        timestamp = F.col(self.spec.dated_by)
        min_timestamp = timestamp_literal(datetime.min)
        return F.when(timestamp < min_timestamp, min_timestamp).otherwise(timestamp)

    def _hour(self) -> Column:
        hour = (
            F.pmod(interval_number(self._time(), HOUR), F.lit(24))
            if self._writes_hours
            else F.lit(None)
        )
        return F.coalesce(hour.cast("int"), F.lit(WHOLE_DAY))

    def _day(self) -> Column:
        name = self.spec.dated_by
        return (
            F.col(name)
            if isinstance(self.schema[name].dataType, DateType)
            else utc_date(self._time())
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return _cast_to_schema(rows, self.schema.fields)

    def _first_id_for(self, rows: DataFrame) -> int | None:
        return (
            self.first_free_id()
            if "id" in self.spec.required and "id" not in rows.columns
            else None
        )

    def _arranged(self, rows: DataFrame, first_id: int | None) -> DataFrame:
        """Sort within partitions and assign ids. Do not shuffle afterwards, or a retry could produce duplicate ids."""
        sort_columns = (DAY_COLUMN, HOUR_COLUMN, "asset", self.spec.dated_by, "tick_id")
        if self.spec.dated_by:
            rows = rows.sortWithinPartitions(
                *(name for name in sort_columns if name in rows.columns)
            )
        return (
            rows
            if first_id is None
            else rows.withColumn("id", F.monotonically_increasing_id() + first_id)
        )

    def _within(self, rows: DataFrame, days: Days | None) -> DataFrame:
        """Fail the write on rows outside ``days``, which would otherwise overwrite unrelated partitions."""
        if days is None:
            return rows
        name = self.spec.dated_by
        range_error = F.raise_error(
            f"a row of {self.spec.name} lies outside the days being replaced"
        )
        return rows.withColumn(
            name,
            F.when(
                _build_partition_filter(self._day(), self._hour(), days), F.col(name)
            ).otherwise(range_error),
        )

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        load_id: str | None = None,
        first_id: int | None = None,
        gather: bool = True,
    ) -> tuple[int, set[str]]:
        """Write rows and return the row count and the overwritten partition paths."""
        rows = rows.withColumn(LOAD_COLUMN, F.lit(load_id).cast("string"))
        partition_columns = [field.name for field in self.partition_fields]
        metrics = [F.count("*").alias("rows")]
        if partition_columns:
            rows = rows.withColumns(
                dict(zip(partition_columns, (self._day(), self._hour()), strict=False))
            )
            if gather and self.spark.conf.get(CLUSTER_SETTING, "true") == "true":
                rows = rows.hint("rebalance", *partition_columns)
        if partition_columns and mode == "overwrite":
            metrics.append(
                F.collect_set(
                    F.struct(F.unix_date(DAY_COLUMN), *partition_columns[1:])
                ).alias("partitions")
            )
        if self._streamed and self._greatest_id is not None:
            metrics.append(
                F.greatest(F.max("id"), F.lit(self._greatest_id)).alias("greatest_id")
            )
        observation = Observation()
        writer = compact_writer(
            self._arranged(rows, first_id).observe(observation, *metrics)
        ).mode(mode)
        if partition_columns:
            writer = writer.partitionBy(*partition_columns).option(
                "partitionOverwriteMode", "dynamic"
            )
        with series_settings(rows.sparkSession):
            writer.parquet(str(self.path))
        write_stats = observation.get
        self._greatest_id = write_stats.get("greatest_id")
        written_partitions = write_stats.get("partitions", ())
        return write_stats["rows"], {
            self._leaf(day if day is None else EPOCH + day * DAY, *hour)
            for day, *hour in written_partitions
        }

    def _overwrite(
        self,
        rows: DataFrame,
        stale_partitions: Collection[str],
        first_id: int | None = None,
        gather: bool = True,
    ) -> int:
        """Overwrite partitions and truncate any ``stale_partitions`` that receive no new rows."""
        row_count, written_partitions = self._write(
            rows, "overwrite", first_id=first_id, gather=gather
        )
        truncate_tasks = (
            partial(self._write_nothing, self.path / leaf_dir, "overwrite")
            for leaf_dir in set(stale_partitions) - written_partitions
        )
        run_concurrently(self.spark, *truncate_tasks)
        return row_count

    def _leaf(self, day: date | None, hour: int = WHOLE_DAY) -> str:
        return (
            f"{_format_partition_folder(day)}/{HOUR_COLUMN}={hour}"
            if self.spec.has_hours
            else _format_partition_folder(day)
        )

    def _leaves(self, days: Days | None) -> set[str]:
        """Return the existing leaf partition directories for the given days and hours."""
        hours = {day for day in days or () if isinstance(day, datetime)}
        leaf_dirs = set()
        requested_hour_dirs = {self._leaf(hour.date(), hour.hour) for hour in hours}
        for day in (
            self.days()
            if days is None
            else self.days() & {*days, *(hour.date() for hour in hours)}
        ):
            folder = _format_partition_folder(day)
            existing_dirs = {folder}
            if self.spec.has_hours:
                existing_dirs = {
                    f"{folder}/{name}"
                    for name in (self.path / folder).names()
                    if name.startswith(HOUR_COLUMN)
                }
            leaf_dirs |= (
                existing_dirs
                if days is None or day in days
                else existing_dirs & requested_hour_dirs
            )
        return leaf_dirs

    def _write_nothing(self, folder: SharedPath, mode: str) -> None:
        fields = [*self.schema, StructField(LOAD_COLUMN, StringType())]
        _cast_to_schema(self.spark.range(0).limit(0).select(), fields).write.parquet(
            str(folder), mode=mode
        )

    def _publish(self, staging_dir: SharedPath, load_id: str) -> int:
        rows = self.spark.read.schema(self.schema).parquet(str(staging_dir / "rows"))
        row_count = self._overwrite(
            rows,
            (staging_dir / "outdated").read_lines(),
            gather=self.would_scatter(rows),
        )
        self._finish(load_id)
        return row_count

    def _marker(self, load_id: str, state: str) -> SharedPath:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", load_id):
            raise ValueError(
                f"a load id may hold only letters, digits, '_', '.' and '-': {load_id!r}"
            )
        return self._loads / f"{load_id}.{state}"

    def _finish(self, load_id: str | None) -> None:
        if load_id is not None:
            self._marker(load_id, "done").touch()


def _cast_to_schema(rows: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Select and cast exactly the given fields, filling missing columns with null."""
    input_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({f.name if f.name in input_columns else 'NULL'} AS {f.dataType.simpleString()}) {f.name}"
            for f in fields
        )
    )


def _build_partition_filter(day: Column, hour: Column, days: Days) -> Column:
    day_filter = is_in_dates(
        day, [partition for partition in days if not isinstance(partition, datetime)]
    )
    epoch_hours = [
        (partition - start_of_day(EPOCH)) // HOUR
        for partition in days
        if isinstance(partition, datetime)
    ]
    return (
        day_filter | (F.unix_date(day) * 24 + hour).isin(epoch_hours)
        if epoch_hours
        else day_filter
    )


def _format_partition_folder(day: date | None) -> str:
    return f"{DAY_COLUMN}={NULL_PARTITION if day is None else day.isoformat()}"


def _list_partition_dates(folder: SharedPath) -> set[date | None]:
    values = [
        name.partition("=")[2]
        for name in folder.names()
        if name.startswith(f"{DAY_COLUMN}=")
    ]
    return {
        None if value == NULL_PARTITION else date.fromisoformat(value)
        for value in values
    }
