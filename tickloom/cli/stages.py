"""Commands for the daily pipeline stages: set up, ingest, compute trends, validate and publish."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Mapping

from tickloom.cli.registry import CommandGroup, get_run_time, show_preview
from tickloom.functions.times import days_between
from tickloom.jobs import publish, validate
from tickloom.jobs.daily_run import run_daily
from tickloom.jobs.ingest import ingest_folder
from tickloom.jobs.load import load_tables
from tickloom.jobs.scheduled_run import run_scheduled
from tickloom.jobs.trends import append_trends
from tickloom.operators.quality.agreement import compare_suites
from tickloom.operators.quality.recheck import run_recheck
from tickloom.session import materialize_locally
from tickloom.sources import jdbc
from tickloom.sources.datasets import Dataset
from tickloom.sources.warehouse import Warehouse

DATABASE_OPTIONS = ("--url", "--properties", "--connections")

command = CommandGroup()


@command("init", "--dataset", "--load-id")
def _init(warehouse: Warehouse, args: Namespace) -> None:
    """Create any missing warehouse tables, and optionally load a dataset."""
    sources = (
        Dataset(warehouse.spark, args.dataset).as_warehouse if args.dataset else {}
    )
    _print_load_summary(warehouse, load_tables(warehouse, sources, args.load_id))


@command("register", "--schema")
def _register(warehouse: Warehouse, args: Namespace) -> None:
    """Register the warehouse tables and their date partitions in the catalog for SQL tools."""
    warehouse.register(args.schema)


@command("import-database", *DATABASE_OPTIONS, "--table", "--load-id")
def _import_database(warehouse: Warehouse, args: Namespace) -> None:
    """Load ticks from a database table over JDBC."""
    ticks = jdbc.read_ticks(warehouse.spark, _database_from_args(args), args.table)
    _print_load_summary(
        warehouse, load_tables(warehouse, {"raw_prices": ticks}, args.load_id)
    )


@command("ingest", "--landing", "--assets", "--currency", "--load-id")
def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest quote snapshots from the landing directory into the tick table."""
    row_count = ingest_folder(
        warehouse,
        args.landing,
        assets=args.assets,
        currency=args.currency,
        load_id=args.load_id,
    )
    print(f"{row_count} tick(s) written")


@command("trends", "--window", "--partial")
def _trends(warehouse: Warehouse, args: Namespace) -> None:
    """Compute trends for all ticks and append them to the trend table."""
    print(
        f"{append_trends(warehouse, args.window, partial=args.partial)} trend row(s) written"
    )


@command(
    "export-trends", *DATABASE_OPTIONS, "--trend-table", "--first-day", "--last-day"
)
def _export_trends(warehouse: Warehouse, args: Namespace) -> None:
    """Append the stored trends for a date range to a database table over JDBC."""
    trends = warehouse.trends.read(days_between(args.first_day, args.last_day))
    jdbc.write_trends(trends, _database_from_args(args), args.trend_table)


@command("validate", "--run-at", "--freshness-minutes")
def _validate(warehouse: Warehouse, args: Namespace) -> None:
    """Run and log the five data-quality checks."""
    validate.require_passed(
        show_preview(
            validate.run_suite(warehouse, get_run_time(args), args.freshness_minutes)
        )
    )


@command("recheck")
def _recheck(warehouse: Warehouse, args: Namespace) -> None:
    """Run the independent check suite without logging the results."""
    validate.require_passed(
        show_preview(materialize_locally(run_recheck(warehouse.read_all())))
    )


@command("compare-suites")
def _compare_suites(warehouse: Warehouse, args: Namespace) -> None:
    """Verify that both check suites report the same violation counts."""
    validate.require_agreement(
        show_preview(materialize_locally(compare_suites(warehouse.read_all())))
    )


@command("gate")
def _gate(warehouse: Warehouse, args: Namespace) -> None:
    """Check that the latest logged run passed."""
    validate.require_latest_run_passed(warehouse.check_log.read())


@command("report", "--output", "--run-at", "--html", "--page")
def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the report for the run date."""
    report = show_preview(
        publish.publish_report(warehouse.read_all(), args.output, get_run_time(args))
    )
    if args.html:
        page = (
            publish.publish_pages(report, args.output)
            .filter(f"page_no = least({args.page}, page_count)")
            .first()
        )
        args.html.write_text(page["html"], encoding="utf-8")
        print(f"saved page {page['page_no']} of {page['page_count']} to {args.html}")


@command("dashboard", "--output", "--assets", "--wide")
def _dashboard(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the dashboard datasets."""
    publish.refresh_dashboard(
        warehouse.read_all(), args.output, args.assets, wide=args.wide
    )


@command(
    "daily-run", "--landing", "--output", "--run-at", "--window", "--freshness-minutes"
)
def _daily_run(warehouse: Warehouse, args: Namespace) -> None:
    """Set up, ingest, compute trends, validate and report. Pass the same --run-at to resume an interrupted run."""
    run_at = get_run_time(args)
    print(f"run at {run_at.isoformat()}")
    result = run_daily(
        warehouse,
        args.landing,
        args.output,
        run_at,
        window_size=args.window,
        max_age_minutes=args.freshness_minutes,
    )
    if result.failed_checks:
        raise validate.ChecksFailed(result.failed_checks)
    print("every check passed")


@command("scheduled-run", "--landing", "--output", "--run-at")
def _scheduled_run(warehouse: Warehouse, args: Namespace) -> None:
    """Run the daily pipeline in append-only mode, refresh the dashboard, and record the run in the run ledger."""
    run_at = get_run_time(args)
    print(f"run at {run_at.isoformat()}")
    if failed_checks := run_scheduled(
        warehouse, args.landing, args.output, run_at
    ).failed_checks:
        raise validate.ChecksFailed(failed_checks)


def _database_from_args(args: Namespace) -> jdbc.Database:
    return jdbc.Database(args.url, args.properties, args.connections)


def _print_load_summary(
    warehouse: Warehouse, rejected_counts: Mapping[str, int]
) -> None:
    for table_name in warehouse.main_tables:
        row_count = warehouse.count_rows(table_name).first()["row_count"]
        print(
            f"{table_name}: {row_count} row(s) stored, {rejected_counts.get(table_name, 0)} set aside"
        )
