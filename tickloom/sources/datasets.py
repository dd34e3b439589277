"""Readers for a dataset directory with one Parquet file or subdirectory per input, named ``<table>.parquet``.

A warehouse location can also be read as a dataset, providing ticks, trends and the check log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.operators.tuning import spread
from tickloom.sources.files import SharedPath
from tickloom.sources.tables import Table, TableSpec
from tickloom.sources.warehouse import DQ_CHECK_RESULTS, RAW_PRICES, TREND_METRICS


@dataclass(frozen=True)
class Dataset:
    """Reads the inputs in ``folder`` with their declared schemas."""

    spark: SparkSession
    folder: str

    @property
    def ticks(self) -> DataFrame:
        """Stored price ticks."""
        return self._read("raw_prices", schemas.TICKS, RAW_PRICES)

    @property
    def trends(self) -> DataFrame:
        """Trend rows written by previous runs."""
        return self._read("stored_trends", schemas.TRENDS, TREND_METRICS)

    @property
    def check_log(self) -> DataFrame:
        """Results of previous data-quality runs."""
        return self._read("dq_check_results", schemas.CHECK_LOG, DQ_CHECK_RESULTS)

    @property
    def snapshots(self) -> DataFrame:
        """Quote responses that have not been ingested."""
        return spread(self._read("quote_snapshots", schemas.SNAPSHOTS))

    @property
    def all_snapshots(self) -> DataFrame:
        """The union of :attr:`snapshots` and any responses from redundant peer collectors."""
        if not SharedPath(self.spark, f"{self.folder}/peer_snapshots.parquet").exists():
            return self.snapshots
        primary, peers = (
            self._read(name, schemas.SNAPSHOTS)
            for name in ("quote_snapshots", "peer_snapshots")
        )
        return spread(primary.union(peers))

    @property
    def exports(self) -> DataFrame:
        """Dumps of the collectors' local databases."""
        return spread(self._read("tick_exports", schemas.EXPORTS))

    @property
    def watchlists(self) -> DataFrame:
        """Asset selections saved by dashboard users."""
        return self._read("watchlists", schemas.WATCHLISTS)

    @property
    def as_warehouse(self) -> dict[str, DataFrame]:
        """Ticks, trends and the check log, keyed by warehouse table name."""
        return {
            "raw_prices": self.ticks,
            "trend_metrics": self.trends,
            "dq_check_results": self.check_log,
        }

    def _read(
        self, name: str, schema: str, table_spec: TableSpec | None = None
    ) -> DataFrame:
        if (
            table_spec
            and (table := Table(self.spark, self.folder, table_spec)).path.exists()
        ):
            return table.read().select(*StructType.fromDDL(schema).names)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
