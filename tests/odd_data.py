"""A small synthetic dataset covering the data quality issues found in real feeds.

The data is skewed: one asset holds about a third of the ticks and one key has hundreds of duplicates. Many
timestamps fall exactly on the boundaries that the queries use.
"""

from __future__ import annotations

import json
import math
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.builders import DAY_MINUTES, make_arrow_table, at
from tickloom import schemas

WEEK_MINUTES = 7 * DAY_MINUTES
POLL_MINUTES = {
    "zorvane": 7.5,
    "quillith": 30,
    "marnuxa": 60,
    "Zorvane": 45,
    "coin.v2-x": 50,
    "～": 55,
    "\U0001f4b0": 58,
    "pegged": 60,
    "\t": 200,
    "rare": 2000,
}
FOLLOWERS = ["follower-a", "follower-b", "follower-c"]
ASSETS = [*POLL_MINUTES, *FOLLOWERS]
EDGE_CASE_ASSETS = [None, "", "  ", "zorvane "]
EDGE_CASE_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5]

# Synthetic response bodies, most of them deliberately malformed.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '[{"zorvane":{"usd":1}}]',
    "{}",
    "<html>busy</html>",
    '{"zorvane":{"usd":1}',
    '{"zorvane":{"usd":1}} trailing',
    '{"zorvane":{"usd":1}},{"0":null}]}',
    '{"zorvane":{"usd":1}},{}',
    '{}],"pair":[{"zorvane":{"usd":1}}',
    '{"zorvane":[],"quillith":{"usd":1}}',
    '{"other":[1,{"a":2}],"zorvane":{"usd":1},"other":{}}',
    "{'zorvane':{'usd':1}}",
    '{"zorvane":7}',
    '{"zorvane":{"usd":2},"other":""}',
    '{"zorvane":"{\\"usd\\":1}"}',
    '{"zorvane": "\\u007b}"}',
    '{"zorvane":7,"zorvane":{"usd":3}}',
    '{"zorvane":{"usd":3},"zorvane":null}',
    '{"zorvane":{"usd":null,"usd":4}}',
    '{"zorvane":{"usd":4,"usd":null}}',
    ' {\n"zor\\u0076ane" : { "\\u0075sd" : 5E-1 } } ',
    '{"zorvane":{"usd":"-1.5e2"},"quillith":{}}',
    '{"zorvane":{"usd":0},"quillith":null}',
    '{"zorvane":{"USD":1,"eur":"n/a"},"other":{"usd":null}}',
    '{"zorvane":{"usd":"NaN"}}',
    '{"zorvane":{"usd":"1e999"}}',
    '{"zorvane":{"usd":"1d"}}',
    '{"zorvane":{"usd":"1\\n"}}',
    '{"zorvane":{"usd":""}}',
    '{"zorvane":{"usd":true}}',
    '{"zorvane":{"usd":[1]}}',
    '{"zorvane":{"usd":{"usd":1}}}',
    '{"zorvane":{"note":{"usd":9},"usd":6}}',
    '{"zorvane":{"note":{"usd":9}}}',
    '{"zorvane":{"usd":123456789012345678901234567890}}',
]

# Synthetic timestamps that cannot be parsed.
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "1706067807",
    "2024-01-25",
    "2024-02-30T00:00:00",
    "2024-01-25T24:00:00",
    "2024-01-25T10:00:60",
    "2024-01-25T10:00",
    "2024-01-25T10:00:00.1234567",
    "2024-01-25T10:00:00+0530",
    "2024-01-25T10:00:00\n",
    " 2024-01-25T10:00:00",
]


def write_edge_case_dataset(folder: Path, *, empty: bool = False) -> str:
    rng = Random(7)
    ticks = _generate_ticks(rng)
    peer_snapshots = [
        (1000 + row_id, 10 + feed_id, *rest)
        for row_id, feed_id, *rest in _generate_snapshots(Random(8))
    ]
    tables = {
        "raw_prices": (ticks, schemas.TICKS),
        "quote_snapshots": (_generate_snapshots(rng), schemas.SNAPSHOTS),
        "tick_exports": (_generate_exports(rng, ticks), schemas.EXPORTS),
        "stored_trends": (_generate_trends(rng, ticks), schemas.TRENDS),
        "dq_check_results": (_generate_check_log(rng), schemas.CHECK_LOG),
        "watchlists": (_generate_watchlists(rng), schemas.WATCHLISTS),
        "peer_snapshots": (peer_snapshots, schemas.SNAPSHOTS),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            make_arrow_table([] if empty else rng.sample(rows, len(rows)), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: list, rate: float = 0.02
) -> object:
    return rng.choice(edge_cases) if rng.random() < rate else default


def _generate_ticks(rng: Random) -> list[tuple]:
    market = [0.0]
    for _ in range(WEEK_MINUTES + 10):
        market.append(market[-1] + rng.gauss(0, 0.0004))
    arrivals = []
    for index, (asset, interval) in enumerate(POLL_MINUTES.items()):
        end_minute = WEEK_MINUTES + {"marnuxa": -60, "Zorvane": -500}.get(asset, 8)
        for minute in (
            poll * interval for poll in range(int(end_minute // interval) + 1)
        ):
            price = 10 ** (4 - index) * math.exp(
                market[int(minute)] + rng.gauss(0, 0.0003)
            )
            if asset == "pegged" or 3000 < minute < 3400:
                price = 1.1 * 10 ** (4 - index)
            if not 5000 < minute < 5200:
                price = _maybe_edge_case(
                    rng,
                    price,
                    [*EDGE_CASE_PRICES, price if asset == "pegged" else price * 100],
                )
                row = (
                    _maybe_edge_case(rng, asset, EDGE_CASE_ASSETS),
                    price,
                    _maybe_edge_case(rng, at(minute), [None], 0.01),
                )
                arrivals.append(
                    (minute + _maybe_edge_case(rng, 0, [1, 90, 4000], 0.05), row)
                )
                if rng.random() < 0.03 and asset != "pegged":
                    arrivals.append(
                        (
                            minute + rng.choice([0, 5000]),
                            (asset, 1.01 * 10 ** (4 - index), at(minute)),
                        )
                    )
    for asset in FOLLOWERS:
        for minute in range(0, 3 * DAY_MINUTES, 60):
            arrivals.append(
                (
                    minute,
                    (
                        asset,
                        math.exp(market[minute] + rng.gauss(0, 0.0005)),
                        at(minute),
                    ),
                )
            )
    hot_key_rows = [("quillith", 1000 + rng.random(), at(6000)) for _ in range(400)]
    arrivals += [(rng.uniform(6000, 9000), row) for row in hot_key_rows]
    arrivals.append((7000, ("rare", 2.0, at(-60 * 365 * DAY_MINUTES))))
    arrivals.sort(key=lambda arrival: arrival[0])
    return [(3 * index - 100, *row) for index, (_, row) in enumerate(arrivals)]


def _generate_snapshots(rng: Random) -> list[tuple]:
    rows = []
    for row_id in range(300):
        requested = ["zorvane", "quillith", *rng.choices([*ASSETS, None, ""], k=2)]
        body = json.dumps(
            {
                asset: {"usd": round(rng.uniform(1, 2), 3)}
                for asset in requested
                if asset is not None
            }
        )
        status = _maybe_edge_case(rng, 200, [None, 304, 399, 400, 429, 503], 0.45)
        if row_id % 4 == 0 and row_id // 4 < len(EDGE_CASE_PAYLOADS):
            body = EDGE_CASE_PAYLOADS[row_id // 4]
            status = 200
        minute = row_id // 2 * 2.5 - _maybe_edge_case(rng, 0, [5, 150], 0.2)
        row = (
            row_id,
            rng.choice([1, 1, 2]),
            row_id // 3,
            row_id % 3 + 1,
            at(minute),
            requested,
            "usd",
            status,
            body,
        )
        rows += [row] * _maybe_edge_case(rng, 1, [2, 7], 0.1)
    for row_id in range(300, 400):
        currency = ("usd", "usd", "eur", "USD")[row_id % 4]
        prices = {
            "zorvane": {currency: row_id % 7 / 4},
            f"{currency}-only": {currency: 1},
        }
        rows.append(
            (
                row_id,
                3 + row_id % 3,
                row_id,
                1,
                at(row_id - 300),
                [*prices],
                currency,
                200,
                json.dumps(prices),
            )
        )
    return rows


def _generate_exports(rng: Random, ticks: list[tuple]) -> list[tuple]:
    rows = []
    for line, (_, asset, price, ts) in enumerate(
        rng.choices([t for t in ticks if t[3]], k=400)
    ):
        ts = _maybe_edge_case(rng, ts, [ts.replace(second=7, microsecond=120_000)], 0.5)
        naive_ts = ts.replace(tzinfo=None)
        variants = [
            ts.isoformat(),
            str(naive_ts),
            f"{naive_ts.isoformat('T', 'milliseconds')}Z",
            f"{naive_ts}-00:30",
        ]
        raw_ts = (
            EDGE_CASE_TIMESTAMPS[line]
            if line < len(EDGE_CASE_TIMESTAMPS)
            else rng.choice(variants)
        )
        rows.append(
            (line, line // 8, asset, _maybe_edge_case(rng, price, [7.25], 0.3), raw_ts)
        )
    return rows


def _generate_trends(rng: Random, ticks: list[tuple]) -> list[tuple]:
    rows = []
    for _, asset, price, ts in rng.choices(ticks, k=500) + [
        (0, "marnuxa", 1.0, at(2 * DAY_MINUTES))
    ]:
        for _ in range(rng.choice([1, 1, 2, 3])):
            window_size = _maybe_edge_case(rng, 5, [None, 0, 20], 0.1)
            volatility = _maybe_edge_case(rng, 1.0, EDGE_CASE_PRICES, 0.1)
            momentum = rng.choice([0.05, -0.05, 1.0, -1.0, math.nan, None])
            label = _maybe_edge_case(
                rng, rng.choice(["up", "down", "flat"]), [None, "UP", "up "], 0.1
            )
            rows.append(
                (len(rows), asset, ts, window_size, price, volatility, momentum, label)
            )
    return rows


def _generate_check_log(rng: Random) -> list[tuple]:
    rows = []
    for hour in range(0, 7 * 24 + 1, 2):
        for check_name in rng.choices(
            ["freshness_check", "duplicate_check", "Zeta"], k=3
        ):
            status = rng.choice(["pass", "pass", "pass", "fail", "PASS", "pass "])
            details = rng.choice(
                ["ok", None, f"{hour} row(s)", "9" * 19 + " rows", "12", "x\n500 rows"]
            )
            rows.append(
                (len(rows), check_name, "raw_prices", status, details, at(60 * hour))
            )
    return rows


def _generate_watchlists(rng: Random) -> list[tuple]:
    watchlists = [
        None,
        [],
        ASSETS,
        ASSETS,
        *(rng.choices([*ASSETS, *EDGE_CASE_ASSETS], k=4) for _ in range(12)),
    ]
    return [(row_id, at(row_id), assets) for row_id, assets in enumerate(watchlists)]
