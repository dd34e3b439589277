"""Reconciliation of the main data quality suite with the independent recheck suite."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.validity import has_bad_asset, has_bad_price
from tickloom.operators.quality import checks
from tickloom.operators.quality.recheck import run_recheck

TIME_ONLY = "only_time_missing"

# Shared invariant -> (main check, independent check, check counting the rows that only the main check includes).
INVARIANTS = {
    "invalid_ticks": ("null_and_range_check", "no invalid prices", TIME_ONLY),
    "duplicate_ticks": ("duplicate_check", "no duplicate price ticks", None),
    "trend_labels": ("trend_label_values_valid", "no invalid trend labels", None),
}


def compare_suites(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run both suites and return one row per shared ``invariant`` with their counts and whether they agree."""
    only_time_missing = (
        F.col("observed_at").isNull() & ~has_bad_asset() & ~has_bad_price()
    )
    main_checks = [
        checks.null_and_range_check(),
        checks.duplicate_check(),
        checks.trend_label_values_valid(),
        checks.Check(
            TIME_ONLY,
            checks.TICK_TABLE,
            F.count_if(only_time_missing),
            "{n} row(s) lack only a time",
        ),
    ]
    results = checks.run_checks(tables, main_checks).unionByName(
        run_recheck(tables), allowMissingColumns=True
    )

    def count_violations(check_name: str | None) -> Column:
        return F.sum(
            F.when(F.col("check_name") == check_name, F.col("measured")).otherwise(0)
        )

    comparisons = [
        F.struct(
            F.lit(invariant).alias("invariant"),
            count_violations(main_check).alias("suite_count"),
            count_violations(independent_check).alias("recheck_count"),
            count_violations(difference_check).alias("known_difference"),
        )
        for invariant, (
            main_check,
            independent_check,
            difference_check,
        ) in INVARIANTS.items()
    ]
    rows = results.agg(F.array(*comparisons).alias("rows")).select(F.inline("rows"))
    return rows.withColumn(
        "agrees",
        F.col("suite_count") == F.col("recheck_count") + F.col("known_difference"),
    )
