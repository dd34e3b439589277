"""Dashboard summary metrics for each saved watchlist."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.indicators import TREND_LABELS
from tickloom.operators.lookup import look_up
from tickloom.operators.quality.findings import FRESHNESS_MINUTES, is_stale
from tickloom.operators.views import latest_trend_panel
from tickloom.session import materialize


def watchlist_digest(
    watchlists: DataFrame,
    ticks: DataFrame,
    trends: DataFrame,
    as_of: datetime,
    max_age_minutes: int = FRESHNESS_MINUTES,
) -> DataFrame:
    """Count the distinct ``assets`` in each watchlist, in total and by state.

    An asset is unknown if it has no tick with a timestamp, and stale if it fails the freshness check. Fresh assets
    are counted as up, down or flat according to their latest stored trend.
    """
    last_seen = ticks.groupBy("asset").agg(F.max("observed_at").alias("latest"))
    states = last_seen.join(latest_trend_panel(trends), "asset", "left").select(
        "asset",
        is_stale(F.col("latest"), as_of, max_age_minutes).alias("is_stale"),
        "trend_label",
    )
    members = watchlists.select(
        "watchlist_id", F.explode_outer(F.array_distinct("assets")).alias("asset")
    )
    stale = F.col("is_stale")
    return (
        look_up(
            members,
            materialize(states, "asset-states"),
            "asset",
            "left",
            salt="watchlist_id",
        )
        .groupBy("watchlist_id")
        .agg(
            F.count("asset").alias("assets"),
            (F.count("asset") - F.count(stale)).alias("unknown_assets"),
            F.count_if(stale).alias("stale_assets"),
            *(
                F.count_if(~stale & (F.col("trend_label") == label)).alias(
                    f"{label}_assets"
                )
                for label in TREND_LABELS
            ),
        )
    )
