"""Explicit input schemas. Schema inference is never used."""

TICKS = "id bigint, asset string, price_usd double, observed_at timestamp"

INDICATORS = (
    "moving_avg_usd double, volatility double, momentum double, trend_label string"
)

TRENDS = f"id bigint, asset string, window_end timestamp, window_size int, {INDICATORS}"

CHECK_LOG = "id bigint, check_name string, target_table string, status string, details string, run_at timestamp"

# One row per collector request. The payload is the response body, normally {asset: {currency: price}}.
SNAPSHOTS = (
    "snapshot_id bigint, feed_id bigint, poll_id bigint, attempt int, observed_at timestamp, "
    "assets array<string>, vs_currency string, http_status int, payload string"
)

# A dump of a collector's local database, with timestamps as strings.
EXPORTS = "line_id bigint, export_id bigint, asset string, price_usd double, observed_at string"

WATCHLISTS = "watchlist_id bigint, saved_at timestamp, assets array<string>"

TICK_COLUMNS = ("id", "asset", "price_usd", "observed_at")
TICK_KEY = ("asset", "observed_at")
INDICATOR_COLUMNS = ("moving_avg_usd", "volatility", "momentum", "trend_label")
TREND_KEY = ("asset", "window_end", "window_size")
TREND_COLUMNS = ("id", *TREND_KEY, *INDICATOR_COLUMNS)

# Synthetic row ID that distinguishes otherwise identical rows in a table. Added on read, not stored.
ROW_ADDRESS_COLUMN = "row_address"
