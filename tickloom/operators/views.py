"""Dashboard and report views: histories, charts and latest states."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.validity import nan_to_null
from tickloom.operators.selection import select_assets
from tickloom.operators.series import Series
from tickloom.operators.ticks import format_for_display
from tickloom.schemas import INDICATOR_COLUMNS, TICK_COLUMNS

RECENT_RESULTS = 20


def price_history(ticks: DataFrame) -> DataFrame:
    """Return all ticks, oldest first, numbered by ``seq_no``. Null timestamps sort first, and ids break ties."""
    return format_for_display(
        _number_by_time(ticks.select(*TICK_COLUMNS), "observed_at")
    )


def trend_history(trends: DataFrame) -> DataFrame:
    """Return all trend rows, sorted and numbered like :func:`price_history`."""
    return _number_by_time(
        trends.select("id", "asset", "window_end", *INDICATOR_COLUMNS), "window_end"
    )


def chart_table(
    df: DataFrame,
    time_col: str,
    value_col: str,
    assets: Sequence[str],
    *,
    strict: bool = False,
) -> DataFrame:
    """Pivot ``value_col`` for the given assets into one row per timestamp and one column per asset.

    Duplicates for an asset and timestamp resolve to the highest id, or raise an error if ``strict`` is set.
    Column names are case-insensitive, so if two assets differ only in case, the second is named ``Name (2)``.
    """
    assets = list(dict.fromkeys(assets))
    filtered = select_assets(df, assets).filter(F.col(time_col).isNotNull())
    if not assets:
        return filtered.select(time_col)
    cell = _latest_value(value_col)
    if strict:
        error_message = F.concat(
            F.lit(f"several rows share one {time_col} for asset "), F.max("asset")
        )
        cell = F.when(F.count("asset") > 1, F.raise_error(error_message)).otherwise(
            cell
        )
    return (
        filtered.groupBy(time_col)
        .pivot("asset", assets)
        .agg(cell)
        .toDF(*_column_names([time_col, *assets]))
    )


def chart_cells(
    df: DataFrame, time_col: str, value_col: str, assets: Sequence[str] | None = None
) -> DataFrame:
    """Return :func:`chart_table` data in long format (time, asset, value), which scales to any number of assets."""
    filtered = select_assets(df, assets).dropna(subset=[time_col, "asset"])
    return filtered.groupBy(time_col, "asset").agg(
        _latest_value(value_col).alias(value_col)
    )


def price_chart(
    ticks: DataFrame, assets: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Pivot prices by asset using :func:`chart_table`."""
    return chart_table(ticks, "observed_at", "price_usd", assets, strict=strict)


def moving_average_chart(
    trends: DataFrame, assets: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Pivot moving averages by asset using :func:`chart_table`."""
    return chart_table(trends, "window_end", "moving_avg_usd", assets, strict=strict)


def latest_trend_panel(trends: DataFrame) -> DataFrame:
    """Return the single latest trend per asset, breaking ties by highest id."""
    row = F.struct("window_end", F.col("id").alias("trend_id"), *INDICATOR_COLUMNS)
    latest = (
        trends.dropna(subset=["asset", "window_end"])
        .groupBy("asset")
        .agg(F.max(row).alias("row"))
    )
    return latest.select("asset", "row.*").select(
        "asset", "trend_id", "window_end", *INDICATOR_COLUMNS
    )


def latest_trends(trends: DataFrame) -> DataFrame:
    """Return all rows at each asset's latest ``window_end``, including ties caused by reruns."""
    non_null = trends.dropna(subset=["asset", "window_end"])
    latest = non_null.groupBy("asset").agg(F.max("window_end").alias("window_end"))
    candidates = keep_latest_in_partition(non_null, ["asset"], "window_end")
    return candidates.join(latest, ["asset", "window_end"], "left_semi").select(
        *trends.columns
    )


def keep_latest_in_partition(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Keep the latest rows per key within each input partition, including ties.

    Spark applies this filter before the shuffle. Unlike ranking by key alone, it does not send all ties to one task.
    """
    window = Window.partitionBy(*keys, "_partition").orderBy(F.desc(time_col))
    ranked = df.withColumn("_partition", F.spark_partition_id()).withColumn(
        "_rank", F.rank().over(window)
    )
    return ranked.filter(F.col("_rank") == 1).drop("_partition", "_rank")


def latest_check_run(log: DataFrame) -> DataFrame:
    """Return all rows from the most recent data-quality run."""
    return log.filter(F.col("run_at") == log.agg(F.max("run_at")).scalar())


def recent_check_results(log: DataFrame, limit: int = RECENT_RESULTS) -> DataFrame:
    """Return the latest log rows, numbered by ``seq_no``. Rows within a run are ordered by check name, then id."""
    sort_keys = [
        (-F.unix_micros("run_at")).alias("age"),
        F.col("check_name"),
        F.col("id"),
    ]
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*sort_keys, "status", "details", "run_at"))
    )
    top = log.orderBy(*sort_keys).limit(limit).agg(sorted_rows.alias("rows"))
    numbered = top.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias("seq_no"), "col.*"
    )
    return numbered.select("seq_no", "id", "check_name", "status", "details", "run_at")


def _latest_value(value_col: str) -> Column:
    return F.max_by(nan_to_null(F.col(value_col)), "id")


def _column_names(headers: Sequence[str]) -> list[str]:
    names: dict[str, str] = {}
    for header in headers:
        suffixed = (f"{header} ({number})" for number in count(2))
        name = next(
            name for name in chain([header], suffixed) if name.lower() not in names
        )
        names[name.lower()] = name
    return list(names.values())


def _number_by_time(df: DataFrame, time_col: str) -> DataFrame:
    return (
        Series(df, [], [time_col, "id"])
        .numbered("seq_no")
        .rows.select("seq_no", *df.columns)
    )
