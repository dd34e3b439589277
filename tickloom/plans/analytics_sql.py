"""DuckDB reference queries for the plans in :mod:`tickloom.plans.analytics` that plain SQL can express."""

from tickloom.plans.common_sql import (
    BY_TIME,
    CLEAN_TICKS,
    HOURLY_RETURNS,
    LABELLED_TICKS,
    TICK_RETURNS,
    floor_timestamp,
    label,
    utc_date,
)


def _snap_to_zero(value: str) -> str:
    return f"if(abs({value}) <= 1e-9, 0, {value})"


_CORRELATION = _snap_to_zero(
    "if(min(a.move) < max(a.move) AND min(b.move) < max(b.move), corr(a.move, b.move), NULL)"
)

TREND_STREAKS = f"""
SELECT asset, min(observed_at) AS started_at, max(observed_at) AS ended_at, trend_label, count(*) AS ticks,
    lead(trend_label) OVER (PARTITION BY asset ORDER BY min(observed_at)) AS next_label
FROM (
    SELECT *, row_number() OVER {BY_TIME}
        - row_number() OVER (PARTITION BY asset, trend_label ORDER BY observed_at) AS island
    FROM {LABELLED_TICKS})
GROUP BY asset, trend_label, island
"""

TREND_HIT_RATES = f"""
WITH pairs AS (
    SELECT momentum, lead(momentum, 4) OVER {BY_TIME} AS later FROM {LABELLED_TICKS} QUALIFY later IS NOT NULL),
thresholds AS (SELECT *, unnest([1, 5, 25, 100]) AS threshold_bp, unnest([1e-2, 5e-2, 25e-2, 1e0]) AS t FROM pairs),
counts AS (
    SELECT threshold_bp, {label("momentum", "t")} AS trend_label, {label("later", "t")} AS next_label,
        count(*) AS n
    FROM thresholds GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY threshold_bp, trend_label) AS share FROM counts
"""

MOVING_AVG_CROSSOVERS = f"""
WITH averages AS (
    SELECT asset, observed_at, avg(price_usd) OVER (w ROWS 4 PRECEDING) AS fast_usd,
        avg(price_usd) OVER (w ROWS 19 PRECEDING) AS slow_usd
    FROM {CLEAN_TICKS} WINDOW w AS {BY_TIME} QUALIFY row_number() OVER w >= 20)
SELECT asset, observed_at, if(fast_usd > slow_usd, 'up', 'down') AS direction, fast_usd, slow_usd
FROM averages WHERE abs(fast_usd / slow_usd - 1) > 1e-9 QUALIFY direction <> lag(direction) OVER {BY_TIME}
"""

MARKET_BREADTH = f"""
SELECT hour_start, count(*) FILTER (trend_label = 'up') AS up_assets,
    count(*) FILTER (trend_label = 'down') AS down_assets, count(*) FILTER (trend_label = 'flat') AS flat_assets,
    median(momentum) AS median_momentum
FROM (
    SELECT *, {floor_timestamp("observed_at", 60)} AS hour_start FROM {LABELLED_TICKS}
    QUALIFY observed_at = max(observed_at) OVER (PARTITION BY asset, hour_start))
GROUP BY hour_start
"""

TICKS_WITH_TREND_ASOF = f"""
WITH trends AS (
    SELECT * FROM stored_trends WHERE window_end IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY asset, window_end))
SELECT ticks.*, trends.id AS trend_id, window_end, moving_avg_usd, trend_label
FROM {CLEAN_TICKS} ticks ASOF LEFT JOIN trends ON ticks.asset = trends.asset AND observed_at >= window_end
"""

OHLC_BARS = "UNION ALL".join(f"""
    SELECT '{grain}' AS grain, asset, {floor_timestamp("observed_at", minutes)} AS bar_start,
        arg_min(price_usd, observed_at) AS open_usd, max(price_usd) AS high_usd, min(price_usd) AS low_usd,
        arg_max(price_usd, observed_at) AS close_usd, avg(price_usd) AS mean_usd, count(*) AS ticks
    FROM {CLEAN_TICKS} GROUP BY asset, bar_start
    """ for grain, minutes in (("5min", 5), ("hour", 60), ("day", 1440)))

PRICE_GRID = f"""
SELECT asset, grid_at, arg_max(price_usd, observed_at) AS price_usd, max(observed_at) AS observed_at
FROM (SELECT *, {floor_timestamp("observed_at", 15)} + to_minutes(15 * unnest(range(5))) AS grid_at FROM {CLEAN_TICKS})
WHERE grid_at >= observed_at GROUP BY asset, grid_at
"""

TOP_MOVERS = f"""
WITH moves AS (
    SELECT asset, {utc_date("observed_at")} AS observed_date, arg_min(price_usd, observed_at) AS first_usd,
        (arg_max(price_usd, observed_at) - first_usd) / first_usd * 100 AS change_pct
    FROM {CLEAN_TICKS} GROUP BY asset, observed_date)
SELECT observed_date, if(change_pct > 0, 'up', 'down') AS direction,
    CAST(row_number() OVER (PARTITION BY observed_date, direction ORDER BY abs(change_pct) DESC, asset)
        AS INTEGER) AS place,
    asset, change_pct
FROM moves WHERE change_pct <> 0 QUALIFY place <= 10
"""

MAX_DRAWDOWN = f"""
WITH peaks AS (SELECT *, max(price_usd) OVER {BY_TIME} AS peak_usd FROM {CLEAN_TICKS})
SELECT asset, (peak_usd - price_usd) / peak_usd * 100 AS drawdown_pct,
    min(observed_at) OVER (PARTITION BY asset, peak_usd) AS peak_at, peak_usd,
    observed_at AS trough_at, price_usd AS trough_usd
FROM peaks QUALIFY row_number() OVER (PARTITION BY asset ORDER BY drawdown_pct DESC, observed_at) = 1
"""

CROSS_RATES = f"""
WITH clean AS {CLEAN_TICKS}
SELECT ticks.id, ticks.asset, ticks.observed_at,
    if(base.observed_at >= ticks.observed_at - INTERVAL 60 MINUTE, base.observed_at, NULL) AS base_at,
    if(base_at IS NULL, NULL, base.price_usd) AS base_usd, ticks.price_usd / base_usd AS rate
FROM (FROM clean WHERE asset <> 'zorvane') ticks
ASOF LEFT JOIN (FROM clean WHERE asset = 'zorvane') base ON ticks.observed_at >= base.observed_at
"""

REALIZED_VOLATILITY = f"""
SELECT asset, {utc_date("observed_at")} AS observed_date, count(*) AS n_returns,
    sqrt(sum(move * move)) AS realized_vol, max(abs(move)) AS largest_move
FROM {TICK_RETURNS} GROUP BY asset, observed_date
"""

BENCHMARK_BETA = f"""
WITH moves AS {HOURLY_RETURNS}
SELECT a.asset, count(*) AS shared_hours,
    {_snap_to_zero("if(min(b.move) < max(b.move), regr_slope(a.move, b.move), NULL)")} AS beta,
    {_CORRELATION} AS correlation
FROM moves a JOIN moves b USING (hour_start) WHERE b.asset = 'zorvane' AND a.asset <> 'zorvane'
GROUP BY a.asset HAVING shared_hours >= 24
"""

WATCHLIST_CORRELATIONS = f"""
WITH moves AS {HOURLY_RETURNS},
members AS (SELECT DISTINCT watchlist_id, unnest(assets) AS asset FROM watchlists),
pairs AS (
    SELECT a.asset AS asset_a, b.asset AS asset_b, count(*) AS n_watchlists
    FROM members a JOIN members b USING (watchlist_id) WHERE a.asset < b.asset GROUP BY ALL),
firsts AS MATERIALIZED (SELECT * FROM pairs JOIN moves ON asset = asset_a)
SELECT asset_a, asset_b, n_watchlists, count(*) AS shared_hours, {_CORRELATION} AS correlation
FROM firsts a JOIN moves b ON b.asset = asset_b AND b.hour_start = a.hour_start
GROUP BY asset_a, asset_b, n_watchlists HAVING shared_hours >= 24
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE links AS (SELECT asset_a, asset_b FROM ({WATCHLIST_CORRELATIONS}) WHERE correlation >= 0.8),
edges (source, target) AS (FROM links UNION ALL SELECT asset_b, asset_a FROM links),
reached (asset, origin) AS (
    SELECT source, source FROM edges
    UNION SELECT target, origin FROM reached JOIN edges ON source = asset WHERE origin < target)
SELECT asset, min(origin) AS group_asset, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY asset
"""

BAND_BREAKOUTS = f"""
SELECT *, (price_usd - moving_avg_usd) / volatility AS distance FROM (
    SELECT id, asset, price_usd, observed_at, avg(price_usd) OVER w AS moving_avg_usd,
        stddev_pop(price_usd) OVER w AS volatility
    FROM {CLEAN_TICKS} WINDOW w AS (PARTITION BY asset ORDER BY observed_at ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 20 AND min(price_usd) OVER w < max(price_usd) OVER w)
WHERE abs(distance) > 3.000001
"""

TREND_BACKTEST = f"""
WITH positions AS (
    SELECT *, CASE trend_label WHEN 'up' THEN 1 WHEN 'down' THEN -1 ELSE 0 END AS held FROM {LABELLED_TICKS}),
steps AS (
    SELECT *, abs(held - lag(held, 1, 0) OVER {BY_TIME}) AS traded, lead(price_usd) OVER {BY_TIME} AS exit_usd,
        lead(observed_at) OVER {BY_TIME} AS exit_at, 1 + held * (exit_usd / price_usd - 1) AS growth
    FROM positions QUALIFY exit_usd IS NOT NULL)
SELECT asset, count(*) AS steps, sum(traded)::BIGINT AS turnover, avg(abs(held)) AS exposure,
    if(min(growth) > 0, sum(ln(if(growth > 0, growth, 1)) - traded * 5e-4), NULL) AS net_return,
    ln(arg_max(exit_usd, observed_at) / arg_min(price_usd, observed_at)) AS hold_return,
    min(exit_at) FILTER (growth <= 0) AS ruined_at
FROM steps GROUP BY asset
"""

MARKET_INDEX = f"""
SELECT hour_start, count(*) AS assets, median(move) AS market_return,
    quantile_disc(move, 0.75) - quantile_disc(move, 0.25) AS dispersion,
    100 * exp(sum(market_return) OVER (ORDER BY hour_start)) AS index_level
FROM {HOURLY_RETURNS} GROUP BY hour_start
"""
