"""Normalize asset spellings that differ only in case or surrounding whitespace to one canonical name."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookup import look_up
from tickloom.operators.tuning import prepare_for_skew_join

PADDING = " \t"


def canonical_spellings(
    ticks: DataFrame, trends: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Return each ``spelling`` with its usage counts and ``canonical_asset``, the variant with the most ticks.

    Ties go to the spelling that sorts first. Null and blank names are excluded.
    """
    sources = {
        "ticks": ticks.select("asset"),
        "trend_rows": trends.select("asset"),
        "n_watchlists": watchlists.select(F.explode(F.array_distinct("assets"))),
    }
    tagged = (
        names.toDF("spelling").withColumn(source, F.lit(True))
        for source, names in sources.items()
    )
    spellings = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged
    ).groupBy("spelling")
    spellings = spellings.agg(*(F.count(source).alias(source) for source in sources))
    spellings = spellings.withColumn(
        "folded", F.lower(F.btrim("spelling", F.lit(PADDING)))
    ).filter("folded != ''")
    canonical_asset = F.min_by("spelling", F.struct(-F.col("ticks"), "spelling")).alias(
        "canonical_asset"
    )
    canonical_lookup = prepare_for_skew_join(
        spellings.groupBy("folded").agg(canonical_asset)
    )
    return spellings.join(canonical_lookup, "folded").select(
        "spelling", "canonical_asset", *sources
    )


def rename_assets(rows: DataFrame, renames: DataFrame, salt: str = "id") -> DataFrame:
    """Replace each ``asset`` that has a match in the stored ``renames`` table with its ``canonical_asset``."""
    joined = look_up(rows, renames, "asset", "left", salt=salt)
    return joined.withColumn("asset", F.coalesce("canonical_asset", "asset")).select(
        *rows.columns
    )


def rename_watchlist_assets(watchlists: DataFrame, renames: DataFrame) -> DataFrame:
    """Rename the assets in each watchlist, preserving order, duplicates, null elements and null or empty arrays."""
    is_null = F.isnull("assets").alias("is_null")
    exploded = watchlists.select(
        "watchlist_id",
        "saved_at",
        is_null,
        F.posexplode_outer("assets").alias("place", "asset"),
    )
    element = F.when(F.col("place").isNotNull(), F.struct("place", "asset"))
    grouped = rename_assets(exploded, renames, "watchlist_id").groupBy(
        "watchlist_id", "saved_at", "is_null"
    )
    ordered_assets = F.when(
        ~F.col("is_null"), F.sort_array(F.collect_list(element))["asset"]
    )
    return grouped.agg(ordered_assets.alias("assets")).drop("is_null")
