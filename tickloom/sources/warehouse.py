"""Warehouse tables for ticks, trends and data quality check results, stored under one location."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.session import run_concurrently
from tickloom.sources.tables import Table, TableSpec

# Tick columns plus lineage metadata: the source snapshot or export line, the number of stored rows compacted into
# this one, and the last merge action applied to it.
RAW_PRICES = TableSpec(
    "raw_prices",
    f"{schemas.TICKS}, snapshot_id bigint, export_id bigint, line_id bigint, copies bigint, merge_action string",
    dated_by="observed_at",
    required=schemas.TICK_COLUMNS,
)

# In computed trend rows, tick_id references the last tick of the window.
TREND_METRICS = TableSpec(
    "trend_metrics",
    f"{schemas.TRENDS}, tick_id bigint, merge_action string",
    dated_by="window_end",
    required=schemas.TREND_COLUMNS,
    has_hours=True,
)

DQ_CHECK_RESULTS = TableSpec(
    "dq_check_results",
    schemas.CHECK_LOG,
    dated_by="run_at",
    required=("id", "check_name", "target_table", "status", "run_at"),
)


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is safe to use in SQL and file paths; otherwise raise ValueError."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


class Warehouse:
    """The three main tables under ``location``, plus any auxiliary tables that jobs store there."""

    def __init__(
        self, spark: SparkSession, location: str, *, streamed: bool = False
    ) -> None:
        self.spark = spark
        self.location = location
        self._streamed = streamed
        self.ticks = self.table(RAW_PRICES)
        self.trends = self.table(TREND_METRICS)
        self.check_log = self.table(DQ_CHECK_RESULTS)

    @property
    def main_tables(self) -> dict[str, Table]:
        """The main tables, keyed by name."""
        return {
            table.spec.name: table
            for table in (self.ticks, self.trends, self.check_log)
        }

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by ``spec`` in this warehouse."""
        return Table(self.spark, self.location, spec, streamed=self._streamed)

    def set_up(self) -> None:
        """Create any missing main tables. Existing tables are left unchanged."""
        run_concurrently(
            self.spark, *(table.create for table in self.main_tables.values())
        )

    def register(self, schema: str) -> None:
        """Register the main tables in a session catalog schema for SQL access. Call again to add new partitions.

        The tables are external, so dropping them from the catalog does not delete their files.
        """
        validate_identifier(schema)
        self.set_up()
        for name, table in self.main_tables.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {schema}.{name} ({table.spec.columns}) "
                f"USING parquet PARTITIONED BY ({StructType(table.partition_fields).toDDL()}) LOCATION :folder",
                {"folder": table.path.qualified()},
            )
            self.spark.catalog.recoverPartitions(f"{schema}.{name}")

    def read_all(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each main table, keyed by table name."""
        return {name: table.read() for name, table in self.main_tables.items()}

    def count_rows(self, name: str) -> DataFrame:
        """Return a single row with ``table_name`` and ``row_count`` for the named main table."""
        return count_rows(self.read_all(), name)


def count_rows(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """Return a single row with ``table_name`` and ``row_count``. ``name`` must be a valid identifier in ``tables``."""
    if validate_identifier(name) not in tables:
        raise ValueError(f"unknown table {name!r}; choose from {', '.join(tables)}")
    return tables[name].agg(
        F.lit(name).alias("table_name"), F.count("*").alias("row_count")
    )
