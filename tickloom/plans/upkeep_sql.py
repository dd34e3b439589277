"""DuckDB reference SQL for the exact (non-approximate) query plans in :mod:`tickloom.plans.upkeep`."""

from tickloom.plans.common_sql import (
    AS_OF,
    CLEAN_TICKS,
    COMPLETE_TICKS,
    EXPORTED_TICKS,
    VALID,
    VALID_TICKS,
)

TICK_COMPACTION = f"""
SELECT *, count(*) OVER same_key AS copies FROM {VALID_TICKS}
WINDOW same_key AS (PARTITION BY asset, observed_at) QUALIFY id = max(id) OVER same_key
"""

TICK_BACKFILL_MERGE = f"""
WITH target AS {CLEAN_TICKS},
source AS (
    SELECT * FROM {EXPORTED_TICKS} WHERE {VALID} QUALIFY id = max(id) OVER (PARTITION BY asset, observed_at))
SELECT asset, observed_at, coalesce(source.price_usd, target.price_usd) AS price_usd,
    CASE WHEN target.id IS NULL THEN 'inserted' WHEN source.id IS NULL THEN 'kept'
        WHEN source.price_usd = target.price_usd THEN 'confirmed' ELSE 'updated' END AS merge_action
FROM target FULL JOIN source USING (asset, observed_at)
"""

TICK_RETENTION = f"""
SELECT *, observed_at < {AS_OF} - INTERVAL 72 HOUR AS carried_over FROM {COMPLETE_TICKS}
QUALIFY NOT carried_over
    OR row_number() OVER (PARTITION BY asset, carried_over ORDER BY observed_at DESC, id DESC) <= 4
"""

ASSET_NAME_REPAIR = """
WITH uses AS (
    SELECT asset AS spelling, 'tick' AS kind FROM raw_prices
    UNION ALL SELECT asset, 'trend' FROM stored_trends
    UNION ALL SELECT unnest(list_distinct(assets)), 'list' FROM watchlists),
spellings AS (
    SELECT spelling, lower(trim(spelling, ' ' || chr(9))) AS folded, count(*) FILTER (kind = 'tick') AS ticks,
        count(*) FILTER (kind = 'trend') AS trend_rows, count(*) FILTER (kind = 'list') AS n_watchlists
    FROM uses GROUP BY spelling)
SELECT spelling, first(spelling) OVER (PARTITION BY folded ORDER BY ticks DESC, spelling) AS canonical_asset,
    ticks, trend_rows, n_watchlists, (sum(ticks) OVER (PARTITION BY folded))::BIGINT AS merged_ticks
FROM spellings WHERE folded <> ''
"""
