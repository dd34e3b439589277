"""Asset name normalisation. Case or padding variants split an asset's series and show up as stale assets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.operators.selection import prefilter_by_keys
from tickloom.operators.spellings import (
    canonical_spellings,
    rename_assets,
    rename_watchlist_assets,
)
from tickloom.operators.tuning import prepare_for_skew_join
from tickloom.session import materialize, run_concurrently
from tickloom.sources.tables import Table, TableSpec
from tickloom.sources.warehouse import Warehouse

WATCHLISTS = TableSpec("watchlists", schemas.WATCHLISTS)
ASSET_SPELLINGS = TableSpec(
    "asset_spellings",
    "spelling string, canonical_asset string, ticks bigint, trend_rows bigint, n_watchlists bigint",
)


def repair_asset_names(warehouse: Warehouse) -> DataFrame:
    """Apply canonical asset names to ticks, trends and watchlists. Only names change, and no rows are dropped.

    The mapping is first appended to ``asset_spellings``. Only date partitions with a non-canonical name are
    rewritten, so the job is idempotent and safe to retry after an interruption. Returns the mapping, with
    ``merged_ticks`` holding the tick count for each canonical name after the repair.
    """
    tables = ticks, trends, watchlists = (
        warehouse.ticks,
        warehouse.trends,
        warehouse.table(WATCHLISTS),
    )
    for table in tables:
        table.recover()
    spellings = materialize(
        canonical_spellings(*(table.read() for table in tables)), "spellings"
    )
    renames = spellings.filter("spelling != canonical_asset").select(
        F.col("spelling").alias("asset"), "canonical_asset"
    )

    def repair_table(table: Table) -> None:
        affected_days = table.days_of(
            prefilter_by_keys(table.read(), renames.select("asset"))
        )
        table.rewrite(lambda df: rename_assets(df, renames), affected_days)

    audit_table = warehouse.table(ASSET_SPELLINGS)
    all_canonical = renames.isEmpty()
    if not (all_canonical and audit_table.path.exists()):
        audit_table.append_missing(spellings)
    if not all_canonical:
        run_concurrently(
            warehouse.spark,
            lambda: repair_table(ticks),
            lambda: repair_table(trends),
            lambda: watchlists.rewrite(lambda df: rename_watchlist_assets(df, renames)),
        )
    tick_counts = (
        ticks.read()
        .groupBy(F.col("asset").alias("canonical_asset"))
        .agg(F.count("*").alias("merged_ticks"))
    )
    result = spellings.join(
        prepare_for_skew_join(tick_counts), "canonical_asset", "left"
    ).fillna(0, ["merged_ticks"])
    return result.select(*spellings.columns, "merged_ticks")
