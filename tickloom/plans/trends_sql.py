"""DuckDB reference SQL for the query plans in :mod:`tickloom.plans.trends`."""

from tickloom.plans.common_sql import (
    CLEAN_TICKS,
    COMPLETE_TICKS,
    EXPORTED_TICKS,
    FULL_WINDOWS,
    TREND_FIELDS,
    VALID,
    indicators,
    label,
    rolling_indicators,
    utc_date,
)

TREND_METRICS = f"SELECT id AS tick_id, {TREND_FIELDS} FROM {FULL_WINDOWS}"

TREND_METRICS_PARTIAL = (
    f"SELECT id AS tick_id, {TREND_FIELDS} FROM ({rolling_indicators(COMPLETE_TICKS)})"
)

MOVING_AVERAGE = (
    f"SELECT id AS tick_id, asset, window_end, moving_avg_usd FROM {FULL_WINDOWS}"
)

ROLLING_VOLATILITY = (
    f"SELECT id AS tick_id, asset, window_end, volatility FROM {FULL_WINDOWS}"
)

ROLLING_MOMENTUM = (
    f"SELECT id AS tick_id, asset, window_end, momentum FROM {FULL_WINDOWS}"
)

WINDOW_ENDPOINTS = f"""
SELECT id AS tick_id, asset, window_end, first_usd, price_usd AS last_usd FROM {FULL_WINDOWS}
"""

TREND_PROJECTION = f"SELECT {TREND_FIELDS} FROM {FULL_WINDOWS}"

PCT_CHANGE = f"""
SELECT id AS tick_id, asset, momentum AS change_pct FROM ({rolling_indicators(COMPLETE_TICKS, 2)}) WHERE ticks = 2
"""

TREND_LABEL = f"""
SELECT *, coalesce({label("momentum")}, 'flat') AS trend_label
FROM (SELECT id, if(isnan(momentum), NULL, momentum) AS momentum FROM stored_trends)
"""

TREND_MULTI_WINDOW = " UNION ALL ".join(
    f"SELECT id AS tick_id, {TREND_FIELDS} FROM ({rolling_indicators(COMPLETE_TICKS, size)}) WHERE ticks = {size}"
    for size in (5, 20, 120)
)

_TRAILING_HOUR = "ORDER BY epoch_us(observed_at) RANGE 3599999999 PRECEDING"

TREND_TIME_WINDOW = f"""
SELECT asset, window_end, ticks, moving_avg_usd, volatility, momentum, trend_label
FROM ({indicators(CLEAN_TICKS, _TRAILING_HOUR)})
"""

TREND_UPSERT = f"""
SELECT {TREND_FIELDS},
    CASE WHEN NOT is_fresh THEN 'kept' WHEN bool_and(is_fresh) OVER same_key THEN 'inserted' ELSE 'replaced' END
        AS merge_action
FROM (
    SELECT true AS is_fresh, id, {TREND_FIELDS} FROM {FULL_WINDOWS}
    UNION ALL SELECT false, id, {TREND_FIELDS} FROM stored_trends)
WHERE asset IS NOT NULL AND window_end IS NOT NULL AND window_size IS NOT NULL
WINDOW same_key AS (PARTITION BY asset, window_end, window_size)
QUALIFY row_number() OVER (same_key ORDER BY is_fresh DESC, id DESC) = 1
"""

TREND_DAY_REBUILD = (
    f"{TREND_METRICS} WHERE {utc_date('window_end')} = DATE '2024-01-29'"
)

_LATE_COUNT = ", CAST(sum(is_late) OVER w AS INTEGER) AS late_ticks"

TREND_LATE_REPAIR = f"""
WITH clean AS {CLEAN_TICKS},
late AS (
    SELECT * FROM {EXPORTED_TICKS} ANTI JOIN clean USING (asset, observed_at) WHERE {VALID}
    QUALIFY id = max(id) OVER (PARTITION BY asset, observed_at)),
combined AS (SELECT *, 0 AS is_late FROM clean UNION ALL BY NAME SELECT *, 1 AS is_late FROM late)
SELECT {TREND_FIELDS}, late_ticks FROM ({rolling_indicators("combined", extra=_LATE_COUNT)})
WHERE ticks = 5 AND late_ticks > 0
"""
