"""Render the daily report as HTML, for viewing in a browser or attaching to an email.

A report has one row per asset, so it is paginated to limit page size. Data quality checks come first so that
their results appear on the first page.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import format_iso
from tickloom.operators.reports import CHECK_SECTION, TREND_SECTION
from tickloom.operators.series import SUM, RunningAggregate, Scope, Series

ROWS_PER_PAGE = 500


class _Section(NamedTuple):
    title: str
    headings: Mapping[str, str]


SECTIONS = {
    CHECK_SECTION: _Section(
        "Most recent data-quality run",
        {
            "check_name": "Check",
            "status": "Status",
            "details": "Details",
            "run_at": "Run at",
        },
    ),
    TREND_SECTION: _Section(
        "Latest trend of each asset",
        {
            "asset": "Asset",
            "moving_avg_usd": "Moving average (USD)",
            "volatility": "Volatility",
            "momentum": "Momentum (%)",
            "trend_label": "Trend",
            "window_end": "Window end",
        },
    ),
}

# Format arguments: report date, page number, page count, rendered sections and generation timestamp.
PAGE = """<!doctype html>
<html lang="en">
<meta charset="utf-8">
<title>Daily report %1$s</title>
<style>
body {font: 15px system-ui} th, td {padding: .2em 1em .2em 0; text-align: left}
tr.pass {color: darkgreen} tr.fail {color: firebrick}
</style>
<h1>Daily report %1$s</h1>
%4$s
<footer>Page %2$d of %3$d, generated at %5$s</footer>
</html>
"""


def render_report_pages(
    reports: DataFrame, rows_per_page: int = ROWS_PER_PAGE
) -> DataFrame:
    """Render stored reports as one row per ``report_date`` and ``page_no``, with ``page_count`` and ``html``."""
    formatted = reports.withColumns(
        {name: format_iso(name) for name in ("window_end", "run_at")}
    )
    cells = F.coalesce(
        *(
            F.when(F.col("report_section") == name, _cells(section))
            for name, section in SECTIONS.items()
        )
    )
    opening_tag = F.coalesce(
        F.concat(F.lit('<tr class="'), "status_class", F.lit('">')), F.lit("<tr>")
    )
    lines = formatted.select(
        "report_date",
        "generated_at",
        "report_section",
        F.coalesce("asset", "check_name").alias("subject"),
        "source_id",
        F.concat(opening_tag, cells, F.lit("</tr>")).alias("line"),
    )
    numbered = Series(
        lines, ["report_date"], ["report_section", "subject", "source_id"]
    ).running(
        place=RunningAggregate(SUM, F.lit(1)),
        places=RunningAggregate(SUM, F.lit(1), Scope.WHOLE),
    )
    pages = numbered.rows.groupBy(
        "report_date", F.ceil(F.col("place") / rows_per_page).alias("page_no")
    ).agg(
        F.ceil(F.max("places") / rows_per_page).alias("page_count"),
        F.max("generated_at").alias("generated_at"),
        F.sort_array(F.collect_list(F.struct("place", "report_section", "line"))).alias(
            "lines"
        ),
    )
    body = F.concat_ws(
        "\n", *(_render_table(name, section) for name, section in SECTIONS.items())
    )
    format_args = (
        F.col("report_date").cast("string"),
        "page_no",
        "page_count",
        body,
        format_iso("generated_at"),
    )
    return pages.select(
        "report_date",
        "page_no",
        "page_count",
        F.format_string(PAGE, *format_args).alias("html"),
    )


def _cells(section: _Section) -> Column:
    """Render a report row's cells, or only its note if the row is a placeholder for an empty section."""
    return F.when(F.col("note").isNotNull(), _cell("note")).otherwise(
        F.concat(*map(_cell, section.headings))
    )


def _cell(column: str) -> Column:
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.concat(F.lit("<td>"), text, F.lit("</td>"))


def _render_table(name: str, section: _Section) -> Column:
    """Render one section as an HTML table, or return null if it has no rows on this page."""
    lines = F.filter("lines", lambda line: line["report_section"] == name)["line"]
    headings = "".join(f"<th>{heading}</th>" for heading in section.headings.values())
    header_html = F.lit(f"<h2>{section.title}</h2>\n<table>\n<tr>{headings}</tr>\n")
    return F.when(
        F.size(lines) > 0,
        F.concat(header_html, F.array_join(lines, "\n"), F.lit("\n</table>")),
    )
