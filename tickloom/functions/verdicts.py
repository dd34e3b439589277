"""Status values and message formatting for data-quality checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PASS, FAIL = "pass", "fail"


def to_check_status(passed: Column) -> Column:
    """Map true to ``pass``, and false or null to ``fail``."""
    return F.when(passed, PASS).otherwise(FAIL)


def has_passed(status: Column) -> Column:
    """Check whether the status is exactly ``pass``, using null-safe equality."""
    return status.eqNullSafe(PASS)


def status_class(status: Column) -> Column:
    """Normalise any logged status to ``pass`` or ``fail``."""
    return to_check_status(has_passed(status))


def format_count_message(template: str, count: Column) -> Column:
    """Replace ``{n}`` in a message template with a count."""
    return F.replace(F.lit(template), F.lit("{n}"), count.cast("string"))
