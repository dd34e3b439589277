"""Validation rules for values and ticks. Every predicate returns true or false, never null."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only spaces. Tabs and other whitespace do not count as blank."""
    return text.isNull() | (F.trim(text) == "")


def is_finite(number: Column) -> Column:
    """Check that a number is not null, NaN or infinite. Spark sorts NaN above infinity, so two comparisons suffice."""
    return number.isNotNull() & (number > -math.inf) & (number < math.inf)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since NaN would otherwise compare as a large positive price."""
    return F.when(~F.isnan(number), number)


def is_missing(df: DataFrame, col_name: str) -> Column:
    """Check whether a value is null or, in a floating-point column, NaN."""
    if isinstance(df.schema[col_name].dataType, DoubleType | FloatType):
        return F.col(col_name).isNull() | F.isnan(col_name)
    return F.col(col_name).isNull()


def has_bad_asset() -> Column:
    """Check whether the tick's asset is null or blank."""
    return is_blank(F.col("asset"))


def has_bad_price() -> Column:
    """Check whether the tick's price is null, NaN, zero or negative."""
    price = F.col("price_usd")
    return price.isNull() | F.isnan(price) | (price <= 0)


def fails_range_check() -> Column:
    """Check whether the tick fails the null and range check."""
    return has_bad_asset() | has_bad_price() | F.col("observed_at").isNull()


def is_complete_tick() -> Column:
    """Check whether the tick has everything the trend job requires: an asset, a timestamp and a finite price."""
    return (
        F.col("asset").isNotNull()
        & F.col("observed_at").isNotNull()
        & is_finite(F.col("price_usd"))
    )


def is_valid_tick() -> Column:
    """Check whether the tick is complete, with a non-blank asset and a positive price."""
    return is_complete_tick() & ~has_bad_asset() & (F.col("price_usd") > 0)


def tick_rejection_reason() -> Column:
    """Return the first matching rejection reason, or null if the tick is valid."""
    return (
        F.when(has_bad_asset(), "bad_asset")
        .when(has_bad_price() | ~is_finite(F.col("price_usd")), "bad_price")
        .when(F.col("observed_at").isNull(), "bad_time")
    )
