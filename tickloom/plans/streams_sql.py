"""DuckDB reference queries for the plans in :mod:`tickloom.plans.streams`, run in batch over the full input."""

from tickloom.plans.common_sql import (
    AS_OF,
    BAD_ASSET,
    BAD_PRICE,
    BY_TIME,
    QUOTES,
    TREND_FIELDS,
    VALID_TICKS,
    floor_timestamp,
    rolling_indicators,
)
from tickloom.plans.ingestion_sql import INGEST_BATCH
from tickloom.plans.trends_sql import TREND_METRICS

STREAM_INGEST = INGEST_BATCH

STREAM_BAD_SNAPSHOTS = f"""
WITH {QUOTES}
SELECT snapshot_id, feed_id, observed_at, payload, rejection AS reason FROM judged WHERE rejection IS NOT NULL
"""

STREAM_TICK_DEDUP = f"SELECT * FROM {VALID_TICKS} QUALIFY id = min(id) OVER (PARTITION BY asset, observed_at)"

STREAM_TREND_REFRESH = TREND_METRICS

STREAM_QUOTES_TO_TRENDS = f"""
WITH {QUOTES},
points AS (SELECT asset, observed_at, arg_max(price_usd, snapshot_id) AS price_usd FROM quoted_ticks GROUP BY ALL)
SELECT {TREND_FIELDS} FROM ({rolling_indicators("points", order="observed_at")}) WHERE ticks = 5
QUALIFY window_end = max(window_end) OVER (PARTITION BY asset)
"""

STREAM_TREND_ALERTS = f"""
WITH advancing AS (
    SELECT * FROM {VALID_TICKS} QUALIFY coalesce(observed_at > max(observed_at) OVER (
        PARTITION BY asset ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT id, asset, observed_at, lag(trend_label) OVER {BY_TIME} AS previous_label, trend_label, momentum
FROM ({rolling_indicators("advancing")}) WHERE ticks = 5 QUALIFY previous_label <> trend_label
"""

STREAM_LATEST_PRICES = f"""
SELECT *, count(*) OVER (PARTITION BY asset) AS ticks_seen, observed_at < {AS_OF} - INTERVAL 60 MINUTE AS is_stale
FROM {VALID_TICKS} QUALIFY row_number() OVER (PARTITION BY asset ORDER BY observed_at DESC, id DESC) = 1
"""

STREAM_SLIDING_STATS = f"""
SELECT asset, window_start, count(*) AS ticks, avg(price_usd) AS mean_usd, min(price_usd) AS low_usd,
    max(price_usd) AS high_usd
FROM (
    SELECT *, {floor_timestamp("observed_at", 15)} - to_minutes(15 * unnest(range(4))) AS window_start
    FROM {VALID_TICKS})
GROUP BY asset, window_start
"""

STREAM_DQ_MONITOR = f"""
SELECT hour_start, count(*) AS ticks, count(*) FILTER ({BAD_ASSET}) AS bad_assets,
    count(*) FILTER ({BAD_PRICE}) AS bad_prices, count(*) FILTER (copy_no = 2) AS duplicate_keys,
    bad_assets + bad_prices + duplicate_keys = 0 AND hour_start IS NOT NULL AS passed
FROM (
    SELECT *, {floor_timestamp("observed_at", 60)} AS hour_start,
        row_number() OVER (PARTITION BY asset, observed_at) AS copy_no
    FROM raw_prices)
GROUP BY hour_start
"""

STREAM_FEED_OUTAGES = """
WITH failures AS (
    SELECT DISTINCT snapshot_id, feed_id, poll_id, observed_at FROM quote_snapshots
    WHERE http_status IS NULL OR http_status >= 400),
marked AS (
    SELECT *, observed_at > lag(observed_at) OVER w + INTERVAL 5 MINUTE AS opens
    FROM failures WINDOW w AS (PARTITION BY feed_id ORDER BY observed_at))
SELECT feed_id, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS failures,
    count(DISTINCT poll_id) AS polls
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY feed_id ORDER BY observed_at) AS outage FROM marked)
GROUP BY feed_id, outage
"""
