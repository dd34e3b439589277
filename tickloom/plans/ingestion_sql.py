"""DuckDB reference queries for the plans in :mod:`tickloom.plans.ingestion`."""

from tickloom.plans.common_sql import (
    EXPORTED_TICKS,
    QUOTES,
    DISPLAY_PRICE,
    floor_timestamp,
    utc_date,
)

SNAPSHOT_SCAN = "SELECT * FROM quote_snapshots"

QUOTE_FLATTEN = INGEST_BATCH = f"WITH {QUOTES} SELECT * FROM quoted_ticks"

MISSING_ASSETS = f"""
WITH {QUOTES}
SELECT DISTINCT snapshot_id, asset, feed_id, observed_at, gap AS reason
FROM judged JOIN quotes USING (snapshot_id)
WHERE rejection IS NULL AND gap IS NOT NULL AND asset IS NOT NULL
"""

FEED_HEALTH = f"""
WITH {QUOTES}
SELECT feed_id, count(*) AS attempts, count(*) FILTER (http_status = 429) AS throttled,
    count(DISTINCT poll_id) AS polls, count(DISTINCT poll_id) FILTER (attempt > 1) AS retried_polls,
    polls - count(DISTINCT poll_id) FILTER (rejection IS NULL) AS lost_polls,
    max(observed_at) FILTER (rejection IS NULL) AS last_success_at
FROM (SELECT DISTINCT * FROM judged) GROUP BY feed_id
"""

TICK_SCAN = f"SELECT asset, {DISPLAY_PRICE}, observed_at FROM raw_prices"

TICK_APPEND = (
    "SELECT * FROM raw_prices WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(price_usd)"
)

TREND_APPEND = """
SELECT * FROM stored_trends
WHERE COLUMNS(*) IS NOT NULL AND NOT (isnan(moving_avg_usd) OR isnan(volatility) OR isnan(momentum))
"""

WAREHOUSE_INIT = f"""
SELECT table_name, stored_rows, offered - stored_rows AS rejected_rows FROM (VALUES
    ('raw_prices', (SELECT count(*) FROM ({TICK_APPEND})), (SELECT count(*) FROM raw_prices)),
    ('trend_metrics', (SELECT count(*) FROM ({TREND_APPEND})), (SELECT count(*) FROM stored_trends)),
    ('dq_check_results', (SELECT count(id || check_name || target_table || status || run_at) FROM dq_check_results),
        (SELECT count(*) FROM dq_check_results))
) counts (table_name, stored_rows, offered)
"""

JDBC_SCAN = "SELECT id, asset, if(isfinite(price_usd), price_usd, NULL) AS price_usd, observed_at FROM raw_prices"

ISO_TIMESTAMPS = f"""
SELECT id AS line_id, observed_at,
    strftime(timezone('UTC', observed_at), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS iso_text,
    {utc_date("observed_at")} AS observed_date
FROM {EXPORTED_TICKS}
"""

REQUIRE_NOT_NULL = f"""
SELECT export_id, count(*) AS offered_rows,
    count(*) FILTER (asset IS NULL OR price_usd IS NULL OR isnan(price_usd) OR observed_at IS NULL)
        AS faulty_rows,
    faulty_rows = 0 AS accepted, if(accepted, offered_rows, 0) AS stored_rows
FROM {EXPORTED_TICKS} GROUP BY export_id
"""

_PRICED_QUOTES = "(SELECT * FROM judged JOIN quotes USING (snapshot_id) WHERE rejection IS NULL AND gap IS NULL)"

_ALL_QUOTES = (
    "all_snapshots AS (FROM quote_snapshots UNION ALL FROM peer_snapshots),"
    + QUOTES.replace("quote_snapshots", "all_snapshots")
)

POLL_COMPLETENESS = f"""
WITH {_ALL_QUOTES},
asked AS (
    SELECT feed_id, asset, poll_id, min(observed_at) AS polled_at,
        bool_or(rejection IS NULL AND price_usd > 0) AS priced
    FROM judged JOIN quotes USING (snapshot_id) WHERE asset IS NOT NULL GROUP BY ALL),
pauses AS (
    SELECT feed_id, asset, priced, {utc_date("polled_at")} AS observed_date,
        lag(polled_at) OVER (PARTITION BY feed_id, asset ORDER BY polled_at, poll_id) AS previous_at,
        greatest((epoch_us(polled_at) - epoch_us(previous_at) + 500000) // 1000000, 1) AS pause
    FROM asked QUALIFY previous_at IS NOT NULL),
usual AS (
    SELECT feed_id, asset, observed_date, pause AS usual_seconds FROM pauses GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY feed_id, asset, observed_date ORDER BY count(*) DESC, pause) = 1)
SELECT feed_id, asset, observed_date, usual_seconds, count(*) AS polls, count(*) FILTER (priced) AS priced_polls,
    sum(greatest(round(pause / usual_seconds) - 1, 0))::BIGINT AS missed_polls,
    priced_polls / (polls + missed_polls) AS completeness
FROM pauses JOIN usual USING (feed_id, asset, observed_date) GROUP BY 1, 2, 3, 4
"""

FEED_PRICE_DEVIATION = f"""
WITH {_ALL_QUOTES},
last_quotes AS (
    SELECT {floor_timestamp("observed_at", 15)} AS period, asset, vs_currency, feed_id, arg_max(price_usd, snapshot_id) AS price
    FROM {_PRICED_QUOTES} WHERE price_usd > 0 GROUP BY ALL),
deviations AS (
    SELECT feed_id, quantile_disc(price, 0.5) OVER market AS middle, abs((price - middle) / middle * 100) AS deviation
    FROM last_quotes WINDOW market AS (PARTITION BY period, asset, vs_currency) QUALIFY count(*) OVER market >= 3)
SELECT feed_id, count(deviation) AS compared, count(*) FILTER (deviation > 2) AS outliers,
    avg(deviation) AS mean_deviation_pct, max(deviation) AS worst_deviation_pct
FROM (SELECT DISTINCT feed_id FROM all_snapshots) LEFT JOIN deviations USING (feed_id) GROUP BY feed_id
"""

CURRENCY_MIXUPS = f"""
WITH {QUOTES},
counted AS (
    SELECT *, count(*) FILTER (lower(vs_currency) = 'usd') OVER (PARTITION BY asset) AS dollar_ticks
    FROM {_PRICED_QUOTES})
SELECT asset, vs_currency, count(*) AS ticks, count(DISTINCT feed_id) AS feeds, min(observed_at) AS first_at,
    max(observed_at) AS last_at, dollar_ticks
FROM counted WHERE lower(vs_currency) <> 'usd' GROUP BY ALL
"""
