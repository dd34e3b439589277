"""DuckDB reference queries for the plans in :mod:`tickloom.plans.reporting`."""

from tickloom.plans.common_sql import (
    AS_OF,
    QUOTES,
    DISPLAY_PRICE,
    check_results,
    rolling_indicators,
    utc_date,
    nan_to_null,
)
from tickloom.plans.ingestion_sql import TICK_APPEND, TREND_APPEND
from tickloom.plans.settings import CHART_ASSETS

_TREND_FIELDS = "asset, moving_avg_usd, volatility, momentum, trend_label, window_end"
_CHECK_FIELDS = "check_name, status, details, run_at"
_IS_LATEST_PER_ASSET = "window_end = max(window_end) OVER (PARTITION BY asset)"
_LATEST_TRENDS = f"(SELECT * FROM stored_trends WHERE asset IS NOT NULL QUALIFY {_IS_LATEST_PER_ASSET})"
_LATEST_RUN = "(SELECT * FROM dq_check_results QUALIFY run_at = max(run_at) OVER ())"


def _pivot_sql(table: str, time_col: str, value_col: str) -> str:
    pivot_exprs = (
        f"last({nan_to_null(value_col)} ORDER BY id) FILTER (asset = '{a}') AS {a}"
        for a in CHART_ASSETS
    )
    return f"""
    SELECT {time_col}, {", ".join(pivot_exprs)} FROM {table}
    WHERE asset IN {CHART_ASSETS} AND {time_col} IS NOT NULL GROUP BY {time_col}
    """


DISTINCT_ASSETS = """
SELECT asset, row_number() OVER (ORDER BY asset) AS seq_no FROM raw_prices WHERE asset IS NOT NULL GROUP BY asset
"""

SELECT_ASSETS = f"""
SELECT id, asset, {DISPLAY_PRICE}, observed_at FROM raw_prices
WHERE asset IN (SELECT unnest(assets) FROM watchlists)
"""

PRICE_HISTORY = f"""
SELECT row_number() OVER (ORDER BY observed_at NULLS FIRST, id) AS seq_no, id, asset, {DISPLAY_PRICE}, observed_at
FROM raw_prices
"""

TREND_HISTORY = """
SELECT row_number() OVER (ORDER BY window_end NULLS FIRST, id) AS seq_no, * EXCLUDE (window_size)
FROM stored_trends
"""

PRICE_PIVOT = _pivot_sql("raw_prices", "observed_at", "price_usd")

MOVING_AVG_PIVOT = _pivot_sql("stored_trends", "window_end", "moving_avg_usd")

LATEST_TREND_SINGLE = DASHBOARD_REFRESH = f"""
SELECT asset, id AS trend_id, window_end, moving_avg_usd, volatility, momentum, trend_label
FROM {_LATEST_TRENDS} QUALIFY id = max(id) OVER (PARTITION BY asset)
"""

LATEST_TREND_WITH_TIES = f"SELECT {_TREND_FIELDS} FROM {_LATEST_TRENDS}"

LATEST_DQ_RUN = f"SELECT {_CHECK_FIELDS} FROM {_LATEST_RUN}"

RECENT_DQ_RESULTS = f"""
SELECT CAST(row_number() OVER (ORDER BY run_at DESC, check_name, id) AS INTEGER) AS seq_no, id, {_CHECK_FIELDS}
FROM dq_check_results QUALIFY seq_no <= 20
"""

STATUS_CLASS = "SELECT id, status, if(status = 'pass', 'pass', 'fail') AS status_class FROM dq_check_results"

DAILY_REPORT = f"""
WITH content AS (
    SELECT 'trends' AS report_section, id AS source_id, {_TREND_FIELDS} FROM {_LATEST_TRENDS}
    UNION ALL BY NAME
    SELECT 'checks' AS report_section, id AS source_id, {_CHECK_FIELDS},
        if(status = 'pass', 'pass', 'fail') AS status_class
    FROM {_LATEST_RUN})
SELECT DATE '2024-01-31' AS report_date, *, if(source_id IS NULL, 'No data available.', NULL) AS note
FROM (VALUES ('trends'), ('checks')) sections (report_section) LEFT JOIN content USING (report_section)
"""

DAILY_REPORT_BACKFILL = f"""
WITH mornings AS (SELECT {AS_OF} - to_hours(24 * back) AS morning FROM range(7) days (back)),
content AS (
    SELECT 'trends' AS report_section, id AS source_id, asset AS subject, trend_label AS outcome,
        window_end AS source_time
    FROM stored_trends WHERE asset IS NOT NULL
    UNION ALL SELECT 'checks', id, check_name, status, run_at FROM dq_check_results)
SELECT {utc_date("morning")} AS report_date, content.* FROM mornings JOIN content ON source_time <= morning
QUALIFY source_time = max(source_time) OVER (
    PARTITION BY morning, report_section, if(report_section = 'trends', subject, NULL))
"""

QUOTES_TO_REPORT = f"""
WITH {QUOTES},
trends AS (SELECT * FROM ({rolling_indicators("quoted_ticks", order="observed_at, snapshot_id")}) WHERE ticks = 5)
SELECT 'trends' AS report_section, {_TREND_FIELDS} FROM trends QUALIFY {_IS_LATEST_PER_ASSET}
UNION ALL BY NAME
SELECT 'checks' AS report_section, check_name, if(passed, 'pass', 'fail') AS status, details, {AS_OF} AS run_at
FROM ({check_results("quoted_ticks", "trends")})
"""

WATCHLIST_DIGEST = f"""
WITH members AS (SELECT DISTINCT watchlist_id, unnest(assets) AS asset FROM watchlists),
ages AS (SELECT asset, max(observed_at) >= {AS_OF} - INTERVAL 60 MINUTE AS is_fresh FROM raw_prices GROUP BY asset),
newest_labels AS (
    SELECT asset, trend_label FROM stored_trends WHERE window_end IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset ORDER BY window_end DESC, id DESC) = 1)
SELECT watchlist_id, count(asset) AS assets, count(asset) FILTER (is_fresh IS NULL) AS unknown_assets,
    count(*) FILTER (NOT is_fresh) AS stale_assets,
    count(*) FILTER (is_fresh AND trend_label = 'up') AS up_assets,
    count(*) FILTER (is_fresh AND trend_label = 'down') AS down_assets,
    count(*) FILTER (is_fresh AND trend_label = 'flat') AS flat_assets
FROM watchlists LEFT JOIN members USING (watchlist_id) LEFT JOIN ages USING (asset)
    LEFT JOIN newest_labels USING (asset)
GROUP BY watchlist_id
"""

ASSET_RANGE_LOOKUP = """
WITH requests AS (SELECT DISTINCT watchlist_id, saved_at, unnest(assets) AS asset FROM watchlists)
SELECT watchlist_id, asset, ticks, low_usd, high_usd, trend_rows, latest_trend_id FROM requests r,
LATERAL (
    SELECT count(*) AS ticks, min(price_usd) FILTER (isfinite(price_usd) AND price_usd > 0) AS low_usd,
        max(price_usd) FILTER (isfinite(price_usd) AND price_usd > 0) AS high_usd
    FROM raw_prices WHERE asset = r.asset AND observed_at > saved_at - INTERVAL 24 HOUR AND observed_at <= saved_at),
LATERAL (
    SELECT count(*) AS trend_rows, last(id ORDER BY window_end, id) AS latest_trend_id
    FROM stored_trends WHERE asset = r.asset AND window_end > saved_at - INTERVAL 24 HOUR AND window_end <= saved_at)
WHERE asset IS NOT NULL
"""

SCHEDULED_RUNS = f"""
WITH {QUOTES},
runs (run, run_at) AS (VALUES (1, {AS_OF} - INTERVAL 24 HOUR), (2, {AS_OF})),
ticks AS (
    SELECT 0 AS added, asset, price_usd, observed_at FROM ({TICK_APPEND})
    UNION ALL
    SELECT if(observed_at < {AS_OF} - INTERVAL 24 HOUR, 1, 2), asset, price_usd, observed_at FROM quoted_ticks),
trends AS (
    SELECT 0 AS added, asset, window_end, window_size FROM ({TREND_APPEND})
    UNION ALL SELECT run, asset, observed_at, 5 FROM runs JOIN ticks ON added <= run WHERE isfinite(price_usd)
    QUALIFY row_number() OVER (PARTITION BY run, asset ORDER BY observed_at) >= 5),
ticks_after AS (FROM runs JOIN ticks ON added <= run),
trends_after AS (FROM runs JOIN trends ON added <= run)
SELECT run_at,
    (SELECT count(*) FROM ticks WHERE added = r.run) AS new_ticks,
    (SELECT count(*) FROM trends WHERE added = r.run) AS new_trends,
    tick_rows, trend_rows, log_rows, tick_rows + trend_rows + log_rows AS distinct_ids,
    (SELECT count(*) - count(DISTINCT (asset, window_end, window_size)) FROM trends_after WHERE run = r.run)
        AS superseded_trends,
    (SELECT count(*) FROM (SELECT run FROM ticks_after GROUP BY run, asset, observed_at HAVING count(*) > 1)
        WHERE run = r.run) AS duplicate_keys,
    (SELECT count(*) FROM (SELECT run, max(observed_at) AS newest FROM ticks_after GROUP BY run, asset)
        WHERE run = r.run AND newest < r.run_at - INTERVAL 60 MINUTE) AS stale_assets,
    (SELECT count(*) FROM (FROM trends_after QUALIFY window_end = max(window_end) OVER (PARTITION BY run, asset))
        WHERE run = r.run) AS report_trends
FROM (
    SELECT *, (SELECT count(*) FROM ticks WHERE added <= run) AS tick_rows,
        (SELECT count(*) FROM trends WHERE added <= run) AS trend_rows,
        (SELECT count(*) FROM dq_check_results) + 5 * run AS log_rows
    FROM runs) r
"""
