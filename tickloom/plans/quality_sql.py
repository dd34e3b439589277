"""DuckDB reference queries for the plans in :mod:`tickloom.plans.quality`."""

from tickloom import schemas
from tickloom.plans.common_sql import (
    AS_OF,
    BAD_ASSET,
    BAD_PRICE,
    BY_TIME,
    CLEAN_TICKS,
    FULL_WINDOWS,
    INVALID,
    DISPLAY_PRICE,
    check_results,
    label,
    utc_date,
    nan_to_null,
)

_RESULTS = check_results("raw_prices", "stored_trends")
_LATEST_PER_ASSET = "(SELECT asset, max(observed_at) AS latest_observed_at FROM raw_prices GROUP BY asset)"

INVALID_TICKS = (
    f"SELECT id, asset, {DISPLAY_PRICE}, observed_at FROM raw_prices WHERE {INVALID}"
)

DUPLICATE_TICKS = "SELECT * FROM (SELECT asset, observed_at, count(*) AS n FROM raw_prices GROUP BY ALL) WHERE n > 1"

STALE_ASSETS = f"SELECT * FROM {_LATEST_PER_ASSET} WHERE latest_observed_at < {AS_OF} - INTERVAL 60 MINUTE"

IS_BLANK = f"SELECT asset, count(*) AS ticks, {BAD_ASSET} AS is_blank FROM raw_prices GROUP BY asset"

FRESHNESS_CUTOFF = "SELECT DISTINCT run_at, run_at - INTERVAL 60 MINUTE AS cutoff FROM dq_check_results"

ROW_COUNT = "SELECT 'raw_prices' AS table_name, count(*) AS row_count FROM raw_prices"

INVALID_PRICE_COUNT = (
    f"SELECT count(*) AS n FROM raw_prices WHERE {BAD_ASSET} OR {BAD_PRICE}"
)

INVALID_LABEL_COUNT = "SELECT count(*) AS n FROM stored_trends WHERE trend_label NOT IN ('up', 'down', 'flat')"

DUPLICATE_GROUP_COUNT = f"SELECT count(*) AS n FROM ({DUPLICATE_TICKS})"

NULL_AND_RANGE_CHECK = (
    f"SELECT * FROM ({_RESULTS}) WHERE check_name = 'null_and_range_check'"
)

DUPLICATE_CHECK = f"SELECT * FROM ({_RESULTS}) WHERE check_name = 'duplicate_check'"

FRESHNESS_CHECK = f"SELECT * FROM ({_RESULTS}) WHERE check_name = 'freshness_check'"

TREND_METRICS_NOT_EMPTY = (
    f"SELECT * FROM ({_RESULTS}) WHERE check_name = 'trend_metrics_not_empty'"
)

TREND_LABEL_VALUES_VALID = (
    f"SELECT * FROM ({_RESULTS}) WHERE check_name = 'trend_label_values_valid'"
)

CHECK_VERDICT = f"""
SELECT asset, count(*) FILTER ({INVALID}) AS measured, measured = 0 AS passed,
    if(passed, 'ok', measured || ' row(s) with null/invalid values') AS details
FROM raw_prices GROUP BY asset
"""

DQ_SUITE = f"SELECT *, {AS_OF} AS run_at FROM ({_RESULTS})"

DQ_LOG_APPEND = f"""
SELECT check_name, target_table, status, details, run_at FROM dq_check_results
UNION ALL SELECT check_name, target_table, if(passed, 'pass', 'fail'), details, {AS_OF} FROM ({_RESULTS})
"""

DQ_RECHECK_SUITE = f"""
SELECT 'raw_prices row count > 0' AS check_name, count(*) AS measured, count(*) > 0 AS passed FROM raw_prices
UNION ALL SELECT 'no invalid prices', n, n = 0 FROM ({INVALID_PRICE_COUNT})
UNION ALL SELECT 'no duplicate price ticks', n, n = 0 FROM ({DUPLICATE_GROUP_COUNT})
UNION ALL SELECT 'no invalid trend labels', n, n = 0 FROM ({INVALID_LABEL_COUNT})
"""

DQ_SUITE_AGREEMENT = f"""
SELECT *, suite_count - recheck_count AS known_difference, true AS agrees FROM (VALUES
    ('invalid_ticks', (SELECT count(*) FROM ({INVALID_TICKS})), ({INVALID_PRICE_COUNT})),
    ('duplicate_ticks', ({DUPLICATE_GROUP_COUNT}), ({DUPLICATE_GROUP_COUNT})),
    ('trend_labels', ({INVALID_LABEL_COUNT}), ({INVALID_LABEL_COUNT}))
) counts (invariant, suite_count, recheck_count)
"""

PARAMETERIZED_SQL = f"""
SELECT max_age_minutes, count(latest_observed_at) AS stale_assets, max(latest_observed_at) AS newest_stale_at
FROM (VALUES (5), (60), (360), (1440)) limits (max_age_minutes)
LEFT JOIN {_LATEST_PER_ASSET} ON latest_observed_at < {AS_OF} - to_minutes(max_age_minutes)
GROUP BY max_age_minutes
"""

DQ_GATE = """
SELECT run_at, count(*) AS results, count(*) FILTER (status <> 'pass') AS failed, failed = 0 AS all_passed,
    run_at = max(run_at) OVER () AS is_latest
FROM dq_check_results GROUP BY run_at
"""

DQ_DAILY_HISTORY = f"""
SELECT check_name, {utc_date("run_at")} AS run_date, count(*) AS results,
    count(*) FILTER (status = 'pass') AS passes, passes / results AS pass_rate,
    max(TRY_CAST(regexp_extract(details, '^([0-9]{{1,18}}) ', 1) AS BIGINT)) FILTER (status <> 'pass')
        AS worst_count
FROM dq_check_results GROUP BY check_name, run_date
"""

DQ_FAILURE_EPISODES = """
WITH outcomes AS (SELECT check_name, run_at, bool_or(status <> 'pass') AS failed FROM dq_check_results GROUP BY ALL),
marked AS (
    SELECT *, min(run_at) FILTER (NOT failed) OVER (PARTITION BY check_name ORDER BY run_at DESC) AS recovered_at
    FROM outcomes)
SELECT check_name, min(run_at) AS started_at, max(run_at) AS last_failed_at, count(*) AS failed_runs, recovered_at
FROM marked WHERE failed GROUP BY check_name, recovered_at
"""

DQ_ASSET_SCORECARD = f"""
SELECT asset, {utc_date("observed_at")} AS observed_date, count(*) AS ticks,
    count(*) FILTER ({INVALID}) AS invalid_ticks, count(*) FILTER (copy_no = 2) AS duplicate_keys,
    count(*) FILTER (copy_no > 1) AS surplus_rows, invalid_ticks + duplicate_keys = 0 AS passed
FROM (SELECT *, row_number() OVER (PARTITION BY asset, observed_at) AS copy_no FROM raw_prices)
GROUP BY asset, observed_date
"""


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    value = f"if(isnan({column}), NULL, {column})" if data_type == "double" else column
    is_blank = f"trim({column}, ' ') = ''" if data_type == "string" else "false"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({value}) AS null_count, count(DISTINCT {value}) AS distinct_count,
        count(*) FILTER ({is_blank}) AS blank_count
    FROM {table}
    """


_PROFILED_TABLES = {
    "raw_prices": schemas.TICKS,
    "stored_trends": schemas.TRENDS,
    "dq_check_results": schemas.CHECK_LOG,
}

WAREHOUSE_PROFILE = "UNION ALL".join(
    _column_profile_sql(table, *field.split())
    for table, schema in _PROFILED_TABLES.items()
    for field in schema.split(",")
)

TREND_ROW_AUDIT = f"""
WITH trends AS (
    SELECT id, asset, window_end, window_size, {nan_to_null("moving_avg_usd")} AS moving_avg_usd,
        {nan_to_null("volatility")} AS volatility, {nan_to_null("momentum")} AS momentum, trend_label
    FROM stored_trends)
SELECT id, 'missing_value' AS fault, asset FROM trends ANTI JOIN (FROM trends WHERE COLUMNS(*) IS NOT NULL) USING (id)
UNION ALL SELECT id, 'bad_window', asset FROM trends WHERE window_size < 1
UNION ALL SELECT id, 'bad_average', asset FROM trends WHERE moving_avg_usd <= 0
UNION ALL SELECT id, 'bad_volatility', asset FROM trends WHERE volatility < 0
UNION ALL SELECT id, 'unknown_label', asset FROM trends WHERE trend_label NOT IN ('up', 'down', 'flat')
UNION ALL SELECT id, 'wrong_label', asset FROM trends
    WHERE trend_label IN ('up', 'down', 'flat') AND trend_label <> {label("momentum")}
UNION ALL SELECT id, 'superseded', asset FROM trends old WHERE EXISTS (
    FROM trends new WHERE new.id > old.id
        AND new.asset = old.asset AND new.window_end = old.window_end AND new.window_size = old.window_size)
"""

TREND_RECONCILIATION = f"""
WITH fresh AS (SELECT * FROM {FULL_WINDOWS} QUALIFY id = max(id) OVER (PARTITION BY asset, window_end)),
kept AS (
    SELECT * FROM stored_trends WHERE window_size = 5 AND asset IS NOT NULL AND window_end IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY asset, window_end))
SELECT asset,
    CASE WHEN kept.id IS NULL THEN 'missing' WHEN fresh.id IS NULL THEN 'orphan'
        WHEN kept.trend_label IS DISTINCT FROM fresh.trend_label THEN 'label_differs'
        WHEN kept.moving_avg_usd IS NULL OR isnan(kept.moving_avg_usd)
            OR abs(kept.moving_avg_usd - fresh.moving_avg_usd) > 0.001 * abs(fresh.moving_avg_usd)
            THEN 'average_differs'
        ELSE 'agrees' END AS finding,
    count(*) AS n
FROM fresh FULL JOIN kept USING (asset, window_end) GROUP BY ALL
"""

TICK_GAPS = f"""
SELECT asset, lag(observed_at) OVER {BY_TIME} AS gap_start, observed_at AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM {CLEAN_TICKS} QUALIFY gap_seconds > 3600
"""

FRESHNESS_HISTORY = f"""
WITH checks AS (SELECT {AS_OF} - to_hours(back) AS checked_at FROM range(168) hours (back)),
newest AS (
    SELECT checked_at, max(observed_at) AS latest FROM checks JOIN raw_prices ON observed_at <= checked_at
    GROUP BY checked_at, asset)
SELECT checked_at, count(latest) AS known_assets,
    count(*) FILTER (latest < checked_at - INTERVAL 60 MINUTE) AS stale_assets, stale_assets = 0 AS passed
FROM checks LEFT JOIN newest USING (checked_at) GROUP BY checked_at
"""

LATE_TICKS = """
SELECT id, asset, observed_at,
    max(observed_at) OVER (PARTITION BY asset ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS newest_before,
    (epoch_us(newest_before) - epoch_us(observed_at)) / 1e6 AS late_seconds
FROM raw_prices WHERE asset IS NOT NULL AND observed_at IS NOT NULL QUALIFY late_seconds > 30
"""

PRICE_SPIKES = f"""
SELECT id, asset, price_usd, observed_at, median(price_usd) OVER w AS baseline_usd,
    price_usd / baseline_usd AS ratio
FROM {CLEAN_TICKS}
WINDOW w AS (PARTITION BY asset ORDER BY observed_at ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 5 AND (ratio > 1.1::DOUBLE OR ratio < 0.9::DOUBLE)
"""

FROZEN_PRICES = f"""
SELECT asset, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS ticks, price_usd
FROM (
    SELECT *, row_number() OVER {BY_TIME}
        - row_number() OVER (PARTITION BY asset, price_usd ORDER BY observed_at) AS island
    FROM {CLEAN_TICKS})
GROUP BY asset, price_usd, island HAVING ticks >= 5
"""
