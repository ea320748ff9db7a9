"""Build, update and query a lake from the command line. Every command prints a summary of what it did."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from retail_lake.analytics import sampling
from retail_lake.catalog import all_queries, accepts_date_argument
from retail_lake.operators.frames import create_small_dataframe
from retail_lake.plans import (
    erasure,
    explore,
    incremental,
    ingest,
    reports,
    stages,
    summaries,
)
from retail_lake.plans.tables import Tables
from retail_lake.quality import quarantine
from retail_lake.schemas import (
    CLEAN,
    FEED,
    LANDING_SCHEMA,
    RAW,
    REPORT,
    SOURCES,
    raw_schema,
)
from retail_lake.session import build_session, default_settings
from retail_lake.settings import InvalidSetting, Settings
from retail_lake.sources.csv_files import TIME_FORMAT, MalformedCsv, write_files
from retail_lake.sources.json_export import DamagedExport, export_lake, restore_lake
from retail_lake.sources.lake import Lake, MissingTable
from retail_lake.sources.storage import exists
from retail_lake.streaming import loading, orders, sales
from retail_lake.streaming.runner import read_stream

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10

# Each streaming job with the folders, within the inbox, that it reads.
STREAMS = {
    "load-files": (loading.load_files, ["landing_files"]),
    "clean-items": (loading.clean_items, ["order_items"]),
    "monthly-sales": (sales.track_monthly_sales, ["order_items"]),
    "top-sellers": (sales.track_top_sellers, ["order_items"]),
    "hourly-orders": (orders.count_hourly_orders, ["orders"]),
    "order-payments": (orders.match_payments, ["orders", "payments"]),
}


def run_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild all four layers from the CSV sources."""
    return summaries.build_inventory(
        stages.refresh(spark, args.source, args.lake, *_load_options(args), args.resume)
    )


def run_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the CSV sources into the raw layer."""
    lake = Lake(spark, args.lake)
    return summaries.build_inventory(
        lake, {RAW: ingest.ingest_folder(lake, args.source, *_load_options(args))}
    )


def run_explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take a first look at the raw layer."""
    lake = Lake(spark, args.lake)
    loaded = {source: lake.raw(source) for source in SOURCES if lake.has(RAW, source)}
    if not loaded:
        raise MissingTable(f"There is no finished raw table in {lake.root}.")
    return explore.build_overview(spark, loaded)


def run_clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean the raw layer."""
    lake = Lake(spark, args.lake)
    return summaries.cleaning_summary(lake.raw, stages.clean(lake))


def run_transform(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the model tables from the clean layer."""
    return summaries.model_summary(stages.transform(Lake(spark, args.lake)))


def run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the eight reports from the sales table."""
    rows = reports.union_reports(stages.report(Lake(spark, args.lake)))
    return rows.filter(rows.position <= PREVIEW_ROWS).orderBy("report", "position")


def run_quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the raw rows that cleaning drops, with their reasons."""
    lake = Lake(spark, args.lake)
    rejected = quarantine.list_rejections(
        quarantine.write_quarantine_tables(lake, lake.raw)
    )
    return (
        rejected.groupBy("table_name", "reason").count().orderBy("table_name", "reason")
    )


def run_merge_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge delivered order files into the clean orders."""
    changes = incremental.merge_orders(
        Lake(spark, args.lake), _read_deliveries(spark, args)
    )
    return changes.groupBy("change_type").count()


def run_update_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply delivered customers, orders and items to the sales table."""
    return incremental.update_sales(
        Lake(spark, args.lake), _read_deliveries(spark, args)
    )


def run_update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply delivered files of every source to all four layers."""
    return incremental.update_lake(
        Lake(spark, args.lake), _read_deliveries(spark, args)
    )


def run_erase_buyers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Erase, for good, the accounts and comments of people who have bought nothing since a day."""
    lake = Lake(spark, args.lake)
    erasure.erase_buyers(lake, args.cutoff)
    return summaries.build_inventory(lake)


def run_dump(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the raw, clean and report layers as JSON documents."""
    lake = Lake(spark, args.lake)
    export_lake(lake, args.output, stages.EXPORTED_TABLES, args.compression)
    return summaries.build_inventory(lake, stages.EXPORTED_TABLES)


def run_restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the tables of a dump in a lake."""
    lake = Lake(spark, args.lake)
    return summaries.build_inventory(lake, restore_lake(args.dump, lake))


def run_compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fold a table's updates into its Parquet files."""
    lake = Lake(spark, args.lake)
    lake.compact(args.layer, args.table)
    return summaries.build_inventory(lake, {args.layer: [args.table]})


def run_export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a table's current rows to a new folder, as CSV or JSON Lines."""
    lake = Lake(spark, args.lake)
    rows = lake.read(args.layer, args.table)
    if args.layer == REPORT and args.table in reports.REPORTS:
        rows = reports.REPORTS[args.table].sort(rows)
    if args.format == "csv":
        write_files(rows, args.output)
    else:
        rows.write.option("timestampNTZFormat", TIME_FORMAT).json(
            args.output, ignoreNullFields=False
        )
    return summaries.build_inventory(lake, {args.layer: [args.table]})


def run_sample(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a share of the orders, with all their related rows, as a lake of its own."""
    lake = Lake(spark, args.lake)
    target = Lake(spark, args.output)
    sample = sampling.export_sample(
        target, Tables(lake.raw, lake), args.one_in, args.seed
    )
    return summaries.build_inventory(target, {CLEAN: sample})


def run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep tables current from the Parquet files that appear in an inbox."""
    job, folders = STREAMS[args.job]
    schemas = {
        name: raw_schema(name) if name in SOURCES else LANDING_SCHEMA
        for name in folders
    }
    streams = (
        read_stream(spark, f"{args.inbox}/{name}", schema, args.max_files)
        for name, schema in schemas.items()
    )
    query = job(*streams, Lake(spark, args.lake), args.interval)
    query.awaitTermination()
    batches = [
        (batch["batchId"], batch["batchDuration"] / 1000)
        for batch in query.recentProgress
    ]
    return create_small_dataframe(spark, batches, "batch long, seconds double")


def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made queries on a lake or a snapshot of raw tables."""
    query = all_queries()[args.name]
    result = query(spark, args.data, args.day) if args.day else query(spark, args.data)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    parser = argparse.ArgumentParser(prog="retail_lake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    repeated = {"action": "append", "default": []}

    def command(
        run: Callable, needs_lake: bool = True, **details
    ) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        options = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **details
        )
        options.set_defaults(run=run, output=None)
        if needs_lake:
            options.add_argument("--lake", required=True, help="the lake's folder")
        options.add_argument(
            "--rows",
            type=int,
            default=80,
            help="how many rows to print (default: %(default)s)",
        )
        options.add_argument(
            "--conf",
            type=assignment,
            metavar="KEY=VALUE",
            help="a Spark setting",
            **repeated,
        )
        return options

    refresh = command(run_refresh)
    refresh.add_argument(
        "--resume",
        action="store_true",
        help="finish a stopped build, keeping its finished tables",
    )
    for options in (refresh, command(run_ingest)):
        options.add_argument(
            "--source", required=True, help="the folder with the CSV files"
        )
        options.add_argument(
            "--files",
            type=_source_option_type(str),
            metavar="SOURCE=GLOB",
            help="where it lies",
            **repeated,
        )
        options.add_argument(
            "--cap",
            type=_source_option_type(int),
            metavar="SOURCE=ROWS",
            help="load no more",
            **repeated,
        )

    for run in (run_explore, run_clean, run_transform, run_report, run_quarantine):
        command(run)
    for options in map(command, (run_update, run_update_sales, run_merge_orders)):
        options.add_argument(
            "--deliveries", required=True, help="a Parquet table of delivered CSV files"
        )
        options.add_argument(
            "--feed",
            type=int,
            default=0,
            help="its number, if there are several; lower loads first",
        )

    erase = command(run_erase_buyers)
    erase.add_argument(
        "--cutoff",
        required=True,
        type=date.fromisoformat,
        help="a purchase from this day on protects",
    )
    dump = command(run_dump)
    dump.add_argument("--output", required=True, help="a new folder for the documents")
    dump.add_argument(
        "--compression",
        choices=("gzip", "none"),
        default="gzip",
        help="how the files are compressed",
    )
    command(run_restore).add_argument(
        "--dump", required=True, help="the folder that dump wrote"
    )

    compact = command(run_compact)
    export = command(run_export)
    for options in (compact, export):
        options.add_argument("layer")
        options.add_argument("table")
    export.add_argument("--output", required=True, help="a new folder for the files")
    export.add_argument("--format", choices=("csv", "json"), default="csv")

    sample = command(run_sample)
    sample.add_argument(
        "--output", required=True, help="a new folder for the sampled lake"
    )
    sample.add_argument(
        "--one-in",
        type=int,
        default=sampling.ORDER_SAMPLE_DENOMINATOR,
        help="draw one order in so many",
    )
    sample.add_argument("--seed", type=int, default=0)

    stream = command(run_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="a folder with one folder per source, or landing_files",
    )
    stream.add_argument(
        "--interval",
        help="keep running, as in '1 minute'; otherwise end when caught up",
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files to take into one batch"
    )

    purposes = (
        f"  {name}\n      {inspect.getdoc(query)}"
        for name, query in all_queries().items()
    )
    listing = {
        "epilog": "\n".join(["queries:", *purposes]),
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    query = command(run_query, needs_lake=False, **listing)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="the folder of a lake or a snapshot"
    )
    query.add_argument(
        "--output", help="a new folder to store the whole result in, as Parquet"
    )
    query.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the backlog's last day, or the first held-out day",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if (
        args.run is run_query
        and args.day
        and not accepts_date_argument(all_queries()[args.name])
    ):
        parser.error(f"{args.name} takes no --day")
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("retail_lake").setLevel(logging.INFO)
        spark = build_session(settings=dict(args.conf))
    try:
        with default_settings(spark, dict(args.conf)):
            _validate_args(spark, args)
            args.run(spark, args).show(args.rows, truncate=60)
    except (
        MissingTable,
        FileExistsError,
        InvalidSetting,
        MalformedCsv,
        DamagedExport,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def assignment(text: str) -> tuple[str, str]:
    """The type of an option that is written as ``KEY=VALUE``."""
    key, value = text.split("=", 1)
    return key, value


def _validate_args(spark: SparkSession, args: Namespace) -> None:
    """Refuse bad settings and an output that is already there now, and not hours into the job."""
    log.info("Running with %s", Settings.of(spark))
    if args.output and exists(spark, args.output):
        raise FileExistsError(f"{args.output} already exists; name a new folder.")


def _source_option_type(read: Callable[[str], object]) -> Callable[[str], tuple]:
    """The type of an option that is written as ``SOURCE=VALUE``."""

    def setting(text: str) -> tuple:
        source, value = assignment(text)
        if source not in SOURCES:
            raise argparse.ArgumentTypeError(
                f"'{source}' is not one of {', '.join(SOURCES)}"
            )
        return source, read(value)

    return setting


def _read_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.deliveries).withColumn(FEED, lit(args.feed))


def _load_options(args: Namespace) -> tuple[dict[str, str], dict[str, int]]:
    return ingest.MANIFEST | dict(args.files), dict(args.cap)
