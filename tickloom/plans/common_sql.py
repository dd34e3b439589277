"""DuckDB SQL fragments shared by the plans' reference queries."""

AS_OF = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"

BAD_ASSET = "(asset IS NULL OR trim(asset, ' ') = '')"
BAD_PRICE = "(price_usd IS NULL OR isnan(price_usd) OR price_usd <= 0)"
INVALID = f"({BAD_ASSET} OR {BAD_PRICE} OR observed_at IS NULL)"
COMPLETE = "(asset IS NOT NULL AND observed_at IS NOT NULL AND isfinite(price_usd))"
VALID = f"({COMPLETE} AND NOT {INVALID})"
DISPLAY_PRICE = "if(isnan(price_usd), NULL, price_usd) AS price_usd"
BY_TIME = "(PARTITION BY asset ORDER BY observed_at)"


def nan_to_null(value: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"if(isnan({value}), NULL, {value})"


def floor_timestamp(timestamp: str, minutes: int) -> str:
    """Return SQL that floors a timestamp to the start of its UTC interval."""
    step = minutes * 60_000_000
    return f"make_timestamptz(epoch_us({timestamp}) - (epoch_us({timestamp}) % {step} + {step}) % {step})"


def utc_date(timestamp: str) -> str:
    """Return SQL that extracts the UTC date from a timestamp."""
    return f"CAST(timezone('UTC', {timestamp}) AS DATE)"


def label(momentum: str, threshold: str = "0.05::DOUBLE") -> str:
    """Return SQL that maps momentum to a trend label."""
    return (
        f"CASE WHEN {momentum} > {threshold} THEN 'up' WHEN {momentum} < -{threshold} THEN 'down' "
        f"WHEN {momentum} IS NOT NULL THEN 'flat' END"
    )


def indicators(ticks: str, window: str, extra: str = "") -> str:
    """Return a query that adds the window's tick count and the four indicators to each row of ``ticks``."""
    return f"""
    SELECT *, {label("momentum")} AS trend_label FROM (
        SELECT *, observed_at AS window_end, count(*) OVER w AS ticks, first(price_usd) OVER w AS first_usd,
            avg(price_usd) OVER w AS moving_avg_usd,
            if(min(price_usd) OVER w = max(price_usd) OVER w, 0, stddev_pop(price_usd) OVER w) AS volatility,
            if(first_usd = 0, 0, (price_usd - first_usd) / first_usd * 100) AS momentum {extra}
        FROM {ticks} WINDOW w AS (PARTITION BY asset {window}))
    """


def rolling_indicators(
    ticks: str, size: int = 5, order: str = "observed_at, id", extra: str = ""
) -> str:
    """Return the :func:`indicators` query for a rolling window of ``size`` rows."""
    window = f"ORDER BY {order} ROWS {size - 1} PRECEDING"
    return indicators(ticks, window, f", {size} AS window_size {extra}")


TREND_FIELDS = (
    "asset, window_end, window_size, moving_avg_usd, volatility, momentum, trend_label"
)

COMPLETE_TICKS = f"(SELECT * FROM raw_prices WHERE {COMPLETE})"
VALID_TICKS = f"(SELECT * FROM raw_prices WHERE {VALID})"
CLEAN_TICKS = f"(SELECT * FROM {VALID_TICKS} QUALIFY id = max(id) OVER (PARTITION BY asset, observed_at))"
FULL_WINDOWS = f"(SELECT * FROM ({rolling_indicators(COMPLETE_TICKS)}) WHERE ticks = 5)"
LABELLED_TICKS = f"(SELECT * FROM ({rolling_indicators(CLEAN_TICKS)}) WHERE ticks = 5)"

TICK_RETURNS = f"""(
    SELECT asset, observed_at, ln(price_usd / lag(price_usd) OVER {BY_TIME}) AS move
    FROM {CLEAN_TICKS} QUALIFY move IS NOT NULL)"""

HOURLY_RETURNS = f"""(
    WITH closes AS (
        SELECT asset, {floor_timestamp("observed_at", 60)} AS hour_start, arg_max(price_usd, observed_at) AS price
        FROM {CLEAN_TICKS} GROUP BY ALL)
    SELECT later.asset, later.hour_start, ln(later.price / earlier.price) AS move
    FROM closes later JOIN closes earlier
        ON later.asset = earlier.asset AND later.hour_start = earlier.hour_start + INTERVAL 1 HOUR)"""

EXPORTED_TICKS = r"""(
    SELECT line_id AS id, export_id, asset, price_usd,
        CASE WHEN regexp_full_match(observed_at,
                '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
            THEN TRY_CAST(observed_at || if(regexp_matches(observed_at, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
                AS TIMESTAMPTZ)
        END AS observed_at
    FROM tick_exports)"""

# CTEs: `judged` (snapshots with their rejection reason), `quotes` (per snapshot id and asset) and `quoted_ticks`.
QUOTES = r"""
bodies AS (
    SELECT DISTINCT snapshot_id, assets, vs_currency, if(json_valid(payload), payload, 'null') AS body
    FROM quote_snapshots),
entries AS (
    SELECT snapshot_id, vs_currency, e.key AS asset, e.value AS entry, e.type AS kind
    FROM bodies, json_each(body) e WHERE json_type(body) = 'OBJECT'
    QUALIFY e.id = max(e.id) OVER (PARTITION BY snapshot_id, e.key)),
prices AS (
    SELECT snapshot_id, asset, true AS is_quoted, p.value ->> '$' AS written,
        CASE WHEN regexp_full_match(written, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(written AS DOUBLE)) THEN TRY_CAST(written AS DOUBLE) END AS price_usd
    FROM entries, json_each(entry) p WHERE kind = 'OBJECT' AND p.key = vs_currency
    QUALIFY p.id = max(p.id) OVER (PARTITION BY snapshot_id, asset)),
quotes AS (
    SELECT snapshot_id, asset, price_usd,
        CASE WHEN kind IS NULL THEN 'absent' WHEN kind = 'NULL' OR len(json_keys(entry)) = 0 THEN 'empty'
            WHEN is_quoted IS NULL THEN 'no_currency' END AS gap
    FROM (SELECT snapshot_id, unnest(assets) AS asset FROM bodies)
    LEFT JOIN entries USING (snapshot_id, asset) LEFT JOIN prices USING (snapshot_id, asset)),
judged AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status >= 400 THEN 'http_error'
        WHEN snapshot_id IN (SELECT snapshot_id FROM bodies WHERE json_type(body) <> 'OBJECT'
            UNION SELECT snapshot_id FROM entries WHERE kind NOT IN ('OBJECT', 'NULL')) THEN 'bad_payload'
        WHEN snapshot_id IN (SELECT snapshot_id FROM quotes WHERE gap IS NULL AND price_usd IS NULL)
            THEN 'bad_price' END AS rejection
    FROM quote_snapshots),
quoted_ticks AS (
    SELECT snapshot_id, asset, price_usd, observed_at FROM judged JOIN quotes USING (snapshot_id)
    WHERE rejection IS NULL AND gap IS NULL)
"""


def check_results(ticks: str, trends: str) -> str:
    """Return a query that runs the five standard data-quality checks on the tick and trend tables."""
    return f"""
    SELECT check_name, target_table, n = 0 AS passed, if(n = 0, 'ok', n || message) AS details FROM (VALUES
        ('null_and_range_check', 'raw_prices', ' row(s) with null/invalid values',
            (SELECT count(*) FROM {ticks} WHERE {INVALID})),
        ('duplicate_check', 'raw_prices', ' duplicate (asset, observed_at) pair(s)',
            (SELECT count(*) FROM (SELECT count(*) AS n FROM {ticks} GROUP BY asset, observed_at) WHERE n > 1)),
        ('freshness_check', 'raw_prices', ' asset(s) with no data in the last 60m',
            (SELECT count(*) FROM (SELECT max(observed_at) AS newest FROM {ticks} GROUP BY asset)
            WHERE newest < {AS_OF} - INTERVAL 60 MINUTE)),
        ('trend_label_values_valid', 'trend_metrics', ' row(s) with an unexpected trend_label',
            (SELECT count(*) FROM {trends} WHERE trend_label NOT IN ('up', 'down', 'flat')))
    ) counts (check_name, target_table, message, n)
    UNION ALL
    SELECT 'trend_metrics_not_empty', 'trend_metrics', count(*) > 0, count(*) || ' row(s) in trend_metrics'
    FROM {trends}
    """
