"""Simple, unoptimised pandas reference implementations of the library's Spark computations."""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd


def clean_ticks(dataset_dir: str) -> pd.DataFrame:
    ticks = pd.read_parquet(f"{dataset_dir}/raw_prices.parquet").dropna()
    ticks = ticks[
        np.isfinite(ticks.price_usd)
        & (ticks.price_usd > 0)
        & (ticks.asset.str.strip(" ") != "")
    ]
    ticks = ticks.sort_values(["asset", "observed_at", "id"])
    return ticks.drop_duplicates(["asset", "observed_at"], keep="last").reset_index(
        drop=True
    )


def labelled_ticks(dataset_dir: str) -> pd.DataFrame:
    ticks = clean_ticks(dataset_dir)
    start_price = ticks.groupby("asset").price_usd.shift(4)
    ticks["momentum"] = (ticks.price_usd - start_price) / start_price * 100
    ticks["label"] = np.select(
        [ticks.momentum > 0.05, ticks.momentum < -0.05], ["up", "down"], "flat"
    )
    return ticks.dropna()


def hourly_returns(dataset_dir: str) -> pd.DataFrame:
    ticks = clean_ticks(dataset_dir)
    closes = ticks.groupby(
        ["asset", ticks.observed_at.dt.floor("h").rename("hour_start")]
    ).price_usd.last()
    closes = closes.reset_index()
    previous_closes = closes.assign(
        hour_start=closes.hour_start + pd.Timedelta(hours=1)
    )
    joined = closes.merge(previous_closes, on=["asset", "hour_start"])
    return joined.assign(move=np.log(joined.price_usd_x / joined.price_usd_y))[
        ["asset", "hour_start", "move"]
    ]


def unit_return_vectors(dataset_dir: str) -> pd.DataFrame:
    returns = hourly_returns(dataset_dir).pivot(
        index="asset", columns="hour_start", values="move"
    )
    returns = returns[
        (returns.count(axis=1) >= 24) & (returns.abs().sum(axis=1) > 0)
    ].fillna(0)
    return returns.div(np.linalg.norm(returns, axis=1), axis=0)


def exponential_average(prices: pd.Series, weight: float) -> list[float]:
    averages = []
    for price in prices:
        averages.append(
            weight * price + (1 - weight) * averages[-1] if averages else price
        )
    return averages


def sigma_clip(returns: np.ndarray) -> np.ndarray:
    inliers = returns[np.abs(returns - returns.mean()) <= 4 * returns.std() + 1e-12]
    return returns if len(inliers) == len(returns) else sigma_clip(inliers)


def parse_response_body(
    body: str | None, assets: list[str]
) -> str | list[float | None]:
    """Return each asset's USD price, or the rejection reason if the response body is invalid."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        entries = json.loads(
            body, parse_float=str, parse_int=str, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return "bad_payload"
    if not isinstance(entries, dict) or not all(
        isinstance(entry, dict | None) for entry in entries.values()
    ):
        return "bad_payload"
    raw_prices = {
        asset: entries[asset]["usd"]
        for asset in assets
        if "usd" in (entries.get(asset) or {})
    }
    for text in raw_prices.values():
        is_decimal = isinstance(text, str) and re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text, re.I | re.A
        )
        if not is_decimal or not np.isfinite(float(text)):
            return "bad_price"
    return [
        float(raw_prices[asset]) if asset in raw_prices else None for asset in assets
    ]
