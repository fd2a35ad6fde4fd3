"""Sales analytics over invoice lines."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.catalog import reports
from tillroll.functions.money import cast_decimals_to_double
from tillroll.plans.deliveries.intake import ingest_files, summarize_stored_months
from tillroll.plans.jobs.batch import BatchResults
from tillroll.plans.jobs.shop import run_shop_job
from tillroll.plans.sales.kpis import kpi_report
from tillroll.session import build_session
from tillroll.sources.csv_files import FEED_FORMAT, CsvFormat, read_delivered_folder
from tillroll.sources.folders import publish
from tillroll.streaming.running import DRAIN_TRIGGER, LIVE_TRIGGER, TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command in its own Spark session."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    with build_session() as spark:
        spark.sparkContext.setLogLevel("ERROR")
        arguments.command(spark, arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser; each subcommand stores its handler in ``command``."""
    display_parser = argparse.ArgumentParser(add_help=False)
    display_parser.add_argument(
        "--rows", type=int, default=30, help="rows to print of each table"
    )
    encoding_parser = argparse.ArgumentParser(add_help=False)
    encoding_parser.add_argument(
        "--encoding", default=FEED_FORMAT.encoding, help="of the CSV files"
    )
    trigger_parser = argparse.ArgumentParser(add_help=False)
    trigger_parser.add_argument(
        "--interval",
        type=float,
        default=LIVE_TRIGGER.interval_seconds,
        help="seconds between batches",
    )
    trigger_parser.add_argument(
        "--time-limit",
        type=float,
        default=LIVE_TRIGGER.time_limit_seconds,
        help="in seconds, 0 for none",
    )

    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, *parents, **options) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=parents,
            **options,
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command(
        "run", _run, display_parser, encoding_parser, trigger_parser
    )
    run_parser.add_argument("--export", help="CSV file or folder with the history")
    run_parser.add_argument(
        "--watch", help="folder in which the feed's CSV files arrive"
    )
    run_parser.add_argument("--output", required=True, help="folder for the results")
    mode_group = run_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--analysis-only", action="store_true", help="skip the stream"
    )
    mode_group.add_argument(
        "--streaming-only", action="store_true", help="skip the batch"
    )
    charts_group = run_parser.add_mutually_exclusive_group()
    charts_group.add_argument(
        "--no-charts", action="store_true", help="skip the chart series"
    )
    charts_group.add_argument(
        "--save-charts", action="store_true", help="publish them as chart_feeds"
    )
    run_parser.add_argument(
        "--drain", action="store_true", help="stream the files present, then stop"
    )

    ingest_parser = add_command("ingest", _ingest, display_parser)
    ingest_parser.add_argument(
        "--deliveries", required=True, help="folder with the delivered files"
    )
    ingest_parser.add_argument("--output", required=True, help="folder for the results")

    report_summaries = [
        f"{name:30}{inspect.getdoc(func).splitlines()[0]}"
        for name, func in reports().items()
    ]
    report_parser = add_command(
        "report",
        _report,
        display_parser,
        trigger_parser,
        epilog="\n".join(report_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report_parser.add_argument(
        "name", choices=reports(), metavar="NAME", help="one of those below"
    )
    report_parser.add_argument(
        "--tables", required=True, help="folder with the shop's Parquet tables"
    )
    report_parser.add_argument(
        "--output", help="folder for what the report publishes, and its result"
    )
    report_parser.add_argument(
        "--live", action="store_true", help="let a stream wait for new files"
    )
    return parser


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish the batch reports, then stream revenue by country from the feed."""
    run_shop_job(
        spark,
        arguments.export,
        arguments.watch,
        arguments.output,
        analysis_only=arguments.analysis_only,
        streaming_only=arguments.streaming_only,
        charts=not arguments.no_charts,
        pace=DRAIN_TRIGGER if arguments.drain else _get_live_pace(arguments),
        csv_format=CsvFormat(arguments.encoding),
        on_batch_done=partial(_show_batch_results, arguments),
        on_publish=partial(_show, arguments.rows, "live_revenue_by_country"),
    )


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Clean and store invoice lines from a directory of CSV files, each with its own header."""
    store = ingest_files(
        read_delivered_folder(spark, arguments.deliveries), arguments.output
    )
    _show(arguments.rows, "delivered_lines", summarize_stored_months(store))


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run one report over the shop's tables."""
    run_report = reports()[arguments.name]
    trigger = _get_live_pace(arguments) if arguments.live else DRAIN_TRIGGER
    all_options = {"output_root": arguments.output, "pace": trigger}
    options = {
        name: all_options[name]
        for name in inspect.signature(run_report).parameters
        if name in all_options
    }
    result_df = run_report(spark, arguments.tables, **options)
    if arguments.output and "output_root" not in options:
        result_df = publish(result_df, arguments.output, arguments.name)
    _show(arguments.rows, arguments.name, result_df)


def _get_live_pace(arguments: argparse.Namespace) -> TriggerConfig:
    return TriggerConfig(arguments.interval, arguments.time_limit or None)


def _show_batch_results(arguments: argparse.Namespace, results: BatchResults) -> None:
    if arguments.save_charts:
        publish(results.charts, arguments.output, "chart_feeds")
    rows = arguments.rows
    preview_df = cast_decimals_to_double(results.export.lines)
    _show(min(rows, 5), "clean_lines", preview_df)
    preview_df.printSchema()
    _show(rows, "kpi_report", kpi_report(results.reports["global_kpis"]))
    for name, table in {
        **results.published,
        **results.reports,
        "charts": results.charts,
    }.items():
        if table is not None:
            _show(rows, name, table)


def _show(rows: int, title: str, table: DataFrame) -> None:
    """Print a table, sorted by any known sort keys since reading from storage loses row order."""
    for sort_columns in (
        ["chart", "pos"],
        ["pos"],
        ["year", "month"],
        ["country", "rank"],
    ):
        if set(sort_columns) <= set(table.columns):
            table = table.orderBy(*sort_columns)
            break
    print(title)
    table.show(rows, truncate=False)
