"""Command-line interface. See ``python -m thermospell --help``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from thermospell.functions.file_names import month_file_glob
from thermospell.functions.months import DECEMBER, JANUARY, MonthRange
from thermospell.operators.cleaning import DEFAULT_STATION
from thermospell.operators.rules import STANDARD_RULES
from thermospell.plans.bundles import extract_months, unpack_lines
from thermospell.plans.ingest import ingest_bundles, ingest_folder, migrate_csv_folder
from thermospell.plans.medallion import MedallionRefresh
from thermospell.plans.reports import (
    build_archive_report,
    build_bundle_report,
    show_report,
)
from thermospell.queries.catalog import all_queries
from thermospell.session import build_session
from thermospell.sources.bundles import read_bundle_folder
from thermospell.sources.csv_files import load_csv_folder
from thermospell.sources.exports import EXPORT_OPTIONS
from thermospell.sources.raw_store import RawStore
from thermospell.sources.storage import new_scratch_path
from thermospell.sources.tables import SCHEMAS
from thermospell.sources.text_files import read_lines
from thermospell.streaming.archive import ArchiveIngest
from thermospell.streaming.job import read_inbox_stream
from thermospell.streaming.readings import (
    DailyExtremes,
    DistinctReadings,
    DistrictHeat,
    LateReadings,
)
from thermospell.streaming.spells import OpenSpells, WaveAlerts

# Streaming jobs that only require a directory, as job name -> (job class, input table).
INBOX_JOBS = {
    "distinct-readings": (DistinctReadings, "readings"),
    "daily-extremes": (DailyExtremes, "readings"),
    "late-readings": (LateReadings, "readings"),
    "wave-alerts": (WaveAlerts, "daily_reports"),
    "open-spells": (OpenSpells, "daily_reports"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "start_year" in args:
        try:
            args.months = MonthRange.of(
                args.start_year, args.end_year, args.start_month, args.end_month
            )
        except ValueError as error:
            parser.error(str(error))
    if args.run is _run_watch and args.job == "district-heat" and not args.stations:
        parser.error("district-heat needs --stations")
    if args.run is _run_ingest and args.bundles and args.redeliveries:
        parser.error(
            "bundles are independent of each other, so --redeliveries needs --archive"
        )
    args.run(build_session(args.master), args)


def _build_parser() -> argparse.ArgumentParser:
    month_options = argparse.ArgumentParser(add_help=False)
    month_options.add_argument("--start-year", type=int, required=True)
    month_options.add_argument("--start-month", type=int, default=JANUARY)
    month_options.add_argument("--end-year", type=int, required=True)
    month_options.add_argument("--end-month", type=int, default=DECEMBER)

    input_options = argparse.ArgumentParser(add_help=False)
    source_group = input_options.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--archive", help="a folder of monthly fixed-width files")
    source_group.add_argument(
        "--bundles",
        help="a .tgz archive of monthly files, or a folder of such archives",
    )

    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument("--output", help="write the result to this new folder")
    output_options.add_argument(
        "--format", choices=["parquet", *EXPORT_OPTIONS], default="parquet"
    )

    parser = argparse.ArgumentParser(
        prog="thermospell", description="Heatwaves and coldwaves on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit or the defaults name it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser, **defaults
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler).format(name)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(run=handler, **defaults)
        return subparser

    for rule in STANDARD_RULES:
        report_parser = add_command(
            rule.name,
            _run_report,
            input_options,
            month_options,
            output_options,
            rule=rule,
        )
        report_parser.add_argument("--station", default=DEFAULT_STATION)
        report_parser.add_argument(
            "--tables",
            help="the folder for landed rows and side outputs (default: a new one)",
        )

    extract_parser = add_command("extract", _run_extract, month_options)
    extract_parser.add_argument("--bundles", required=True)
    extract_parser.add_argument("--tables", required=True)

    load_parser = add_command("load", _run_load, output_options)
    load_parser.add_argument(
        "--csv",
        required=True,
        help="a folder of monthly CSV files, whose headers may differ",
    )

    migrate_parser = add_command("migrate", _run_migrate)
    migrate_parser.add_argument("--csv", required=True)
    migrate_parser.add_argument("--tables", required=True)

    ingest_parser = add_command("ingest", _run_ingest, input_options)
    ingest_parser.add_argument("--tables", required=True)
    ingest_parser.add_argument(
        "--redeliveries",
        action="store_true",
        help="also replace months delivered again",
    )

    refresh_parser = add_command("refresh", _run_refresh, input_options)
    refresh_parser.add_argument("--tables", required=True)

    watch_parser = add_command("watch", _run_watch)
    watch_parser.add_argument("job", choices=["archive", "district-heat", *INBOX_JOBS])
    watch_parser.add_argument(
        "--inbox", required=True, help="where month files or Parquet files land"
    )
    watch_parser.add_argument("--tables", required=True)
    watch_parser.add_argument(
        "--stations", help="the station register as Parquet, for district-heat"
    )
    watch_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    query_parser = add_command("query", _run_query, output_options)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    return parser


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report one station's {}s in a range of months."""
    tables_dir = args.tables or new_scratch_path(spark, "report")
    if args.bundles:
        report = build_bundle_report(
            read_bundle_folder(spark, args.bundles),
            args.rule,
            args.months,
            tables_dir,
            args.station,
        )
    else:
        period = (args.start_year, args.end_year, args.start_month, args.end_month)
        report = build_archive_report(
            spark, args.rule, args.archive, f"{tables_dir}/raw", *period, args.station
        )
    show_report(report, args.rule)
    if args.output:
        _save(report, args)


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Unpack a range of months from .tgz archives into CSV folders."""
    extract_months(read_bundle_folder(spark, args.bundles), args.months, args.tables)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Unite CSV files by column name into one table of text; without --output, show its first rows."""
    df = load_csv_folder(spark, args.csv, keep_other_fields=True)
    _save_or_show(
        (
            df.withColumn("other_fields", to_json("other_fields"))
            if args.format == "csv"
            else df
        ),
        args,
    )


def _run_migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store monthly CSV files, with all their columns, as a Parquet table by year and month."""
    migrate_csv_folder(spark, args.csv, args.tables)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the months that the raw table lacks; the first run is the backfill."""
    store = RawStore(spark, f"{args.tables}/raw")
    if args.bundles:
        ingest_bundles(
            store, read_bundle_folder(spark, args.bundles), args.tables, "ingest"
        )
    else:
        ingest_folder(store, args.archive, "ingest", args.redeliveries)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the raw, clean, daily and wave tables, or finish a refresh that was stopped."""

    def load_lines() -> DataFrame:
        if args.bundles:
            return unpack_lines(
                read_bundle_folder(spark, args.bundles), None, args.tables
            )
        return read_lines(spark, args.archive, month_file_glob())

    waves = MedallionRefresh(spark, args.tables, load_lines).run()
    print(f"Waves stored: {waves.count()}")


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job from its saved progress."""
    if args.job == "archive":
        job = ArchiveIngest(spark, args.inbox, args.tables)
        stream = job.watch()
    elif args.job == "district-heat":
        job = DistrictHeat(
            spark.read.schema(SCHEMAS["stations"]).parquet(args.stations), args.tables
        )
        stream = read_inbox_stream(spark, args.inbox, "readings")
    else:
        job_class, table_name = INBOX_JOBS[args.job]
        job = job_class(spark, args.tables)
        stream = read_inbox_stream(spark, args.inbox, table_name)
    job.start(stream, args.every).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query; without --output, show its first rows."""
    _save_or_show(all_queries()[args.name](spark, args.data), args)


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        _save(df, args)
    else:
        df.show(truncate=False)


def _save(df: DataFrame, args: argparse.Namespace) -> None:
    df.write.save(args.output, args.format, **EXPORT_OPTIONS.get(args.format, {}))
