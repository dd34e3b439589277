"""Helpers for passing input columns through an operator.

Operators accept ``keep``, one or more input columns to return alongside their results. These are packed into a struct
to avoid name collisions with intermediate columns. A result column replaces a passthrough column of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSTHROUGH_COLUMN = "kept_columns"


def pack_passthrough(keep: Sequence[str]) -> Column:
    """Pack the passthrough columns into a single struct."""
    return F.struct(
        *(F.col(f"`{name.replace('`', '``')}`") for name in dict.fromkeys(keep))
    ).alias(PASSTHROUGH_COLUMN)


def select_with_passthrough(df: DataFrame, *result_cols: str | Column) -> DataFrame:
    """Select the unpacked passthrough columns, followed by the operator's result columns."""
    result_names = {name.lower() for name in df.select(*result_cols).columns}
    passthrough = [
        name
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(
        *(F.col(PASSTHROUGH_COLUMN)[name].alias(name) for name in passthrough),
        *result_cols,
    )
