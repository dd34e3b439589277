"""Edge case tests for column expressions."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df, collect_rows
from tickloom.functions import indicators, times, validity, verdicts


@pytest.fixture
def applied(spark):
    def apply(column_fn, data_type: str, values: list) -> list:
        df = make_df(spark, enumerate(values), f"place int, value {data_type}")
        return [
            result
            for _, result in collect_rows(
                df.select("place", column_fn(F.col("value")).alias("result"))
            )
        ]

    return apply


def test_label_thresholds_are_strict(applied):
    labels = applied(
        indicators.trend_label, "double", [0.05, -0.05, 0.051, -0.051, None]
    )
    assert labels == ["flat", "flat", "up", "down", None]


def test_pct_change_is_zero_for_zero_base_and_flips_sign_for_negative_base(applied):
    changes = applied(
        lambda base: indicators.pct_change(base, F.lit(-5.0)),
        "double",
        [0.0, -10.0, 5.0, None],
    )
    assert changes == [0.0, -50.0, -200.0, None]


def test_is_blank_matches_null_empty_and_space_only_strings(applied):
    assert applied(validity.is_blank, "string", [None, "", "  ", "\t", " a"]) == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_is_finite_rejects_nan_infinity_and_null(applied):
    values = [1e308, -0.0, math.nan, math.inf, -math.inf, None]
    assert applied(validity.is_finite, "double", values) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_status_class_requires_exact_match_to_pass(applied):
    classes = applied(
        verdicts.status_class, "string", ["pass", "PASS", "pass ", "error", None]
    )
    assert classes == ["pass", "fail", "fail", "fail", "fail"]


def test_equivalent_iso_formats_parse_to_same_timestamp(applied):
    variants = [
        "2024-01-25T07:05:09.12",
        "2024-01-25 07:05:09.120Z",
        "2024-01-25T12:35:09.120000+05:30",
        "2024-01-25T06:35:09.120-00:30",
        "2024-01-26T06:05:09.120+23:00",
    ]
    formatted = applied(
        lambda text: times.format_iso(times.parse_iso(text)), "string", variants
    )
    assert set(formatted) == {"2024-01-25T07:05:09.120000+00:00"}
    assert applied(times.parse_iso, "string", formatted[:1]) == [
        datetime(2024, 1, 25, 7, 5, 9, 120_000, UTC)
    ]


def test_malformed_timestamps_parse_to_null(applied):
    # Synthetic, deliberately malformed timestamps.
    texts = [
        None,
        "",
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2024-01-25T07:05:09+24:00",
        "07:05:09",
        "now",
    ]
    assert applied(times.parse_iso, "string", texts) == [None] * len(texts)


def test_intervals_align_to_utc_including_before_epoch(applied):
    timestamps = [at(0), at(23 * 60 + 59.5), datetime(1969, 12, 31, 23, 30, tzinfo=UTC)]
    assert applied(times.utc_date, "timestamp", timestamps) == [
        date(2024, 1, 24)
    ] * 2 + [date(1969, 12, 31)]
    floors = applied(
        lambda ts: times.floor_time(ts, times.HOUR), "timestamp", timestamps
    )
    assert floors == [at(0), at(23 * 60), datetime(1969, 12, 31, 23, tzinfo=UTC)]
    ceilings = applied(
        lambda ts: times.ceil_time(ts, times.HOUR), "timestamp", timestamps
    )
    assert ceilings == [at(0), at(24 * 60), datetime(1970, 1, 1, tzinfo=UTC)]
