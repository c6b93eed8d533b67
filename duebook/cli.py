"""Run the premium payment jobs and queries."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from duebook import schemas
from duebook.operators import cleaning, deliveries
from duebook.plans import analysis, build, feed, incremental
from duebook.queries import named_queries, describe_query, writes_output
from duebook.session import build_session
from duebook.sources import csv_files
from duebook.sources.results import write_results
from duebook.sources.scratch import materialize
from duebook.sources.warehouse import (
    DIM_POLICY,
    FACT_TRANSACTION,
    PAYMENT_MART,
    STAGING,
    UnfinishedTableError,
    Warehouse,
)
from duebook.streaming import jobs
from duebook.streaming.sources import read_landing_stream

PREVIEW_ROWS = 30
CHECK_FAILED, TABLE_UNFINISHED = 3, 4

# Streaming job name -> (job factory, input schema).
STREAMS = {
    "clean-feed": (jobs.clean_feed, schemas.RAW_FEED),
    "feed-quality": (jobs.feed_quality, schemas.RAW_FEED),
    "monthly-payment-status": (jobs.monthly_payment_status, schemas.TRANSACTION),
    "policy-state": (jobs.policy_state, schemas.TRANSACTION),
    "overdue-cases": (jobs.overdue_cases, schemas.TRANSACTION),
}

ARGUMENTS = {
    "source": {"help": "file, folder or glob of the raw feed"},
    "extract": {"help": "file or folder of a clean CSV extract"},
    "warehouse": {"help": "root folder of the warehouse"},
    "output": {"help": "folder whose results are replaced"},
    "landing": {"help": "folder in which Parquet files arrive"},
    "table": {"help": "folder of the table to keep current, and of its checkpoint"},
    "data_dir": {"help": "folder of the input tables"},
    "statement": {"help": "one Spark SQL statement"},
    "job": {"choices": STREAMS},
    "name": {
        "choices": named_queries(),
        "metavar": "name",
        "help": "see the list command",
    },
    "--format": {
        "choices": ("csv", "parquet"),
        "default": "csv",
        "help": "CSV files whose headers name the ten fields in any order, or Parquet",
    },
    "--date-layout": {
        "action": "append",
        "default": [],
        "help": "also accept dates like this, such as dd/MM/yyyy; may be repeated",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "keep the discarded records, with reasons",
    },
    "--prefix": {"default": "", "help": "put before the namespaces' names"},
    "--by-month": {"action": "store_true", "help": "allow later incremental merges"},
    "--build-id": {"help": "repeat the id of a stopped build to resume it"},
    "--interval": {"help": "keep running, with a batch every '5 minutes'"},
    "--output": {
        "help": "folder for what the query stores; by default it is discarded"
    },
    "--save": {
        "help": "folder in which to store the whole result under its name, as Parquet"
    },
}
_FEED = ("source", "--format", "--date-layout", "--quarantine")
_WAREHOUSE = ("warehouse", "--prefix")
_NEW_WAREHOUSE = (*_WAREHOUSE, "--by-month", "--build-id")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    try:
        return options.run(options) or 0
    except UnfinishedTableError as error:
        logging.getLogger(__name__).error("%s", error)
        return TABLE_UNFINISHED


def _run_clean(options: Namespace) -> None:
    """Clean a raw feed into OUTPUT/clean_csv and profile it before and after."""
    raw_df, order_cols = _ingest_feed(options)
    _preview(feed.clean_feed(raw_df, options.output, order_cols).reports)


def _run_build(options: Namespace) -> None:
    """Rebuild the warehouse from a clean extract, then run reports and quality checks."""
    _preview(
        build.build_warehouse(
            _get_warehouse(options), _read_extract(options), options.output
        )
    )


def _run_pipeline(options: Namespace) -> None:
    """Clean a raw feed and rebuild the warehouse from it."""
    raw_df, order_cols = _ingest_feed(options)
    _preview(
        build.feed_to_reports(
            _get_warehouse(options), raw_df, options.output, order_cols
        )
    )


def _run_merge(options: Namespace) -> None:
    """Merge a clean extract into the star schema of a warehouse built with --by-month."""
    incremental.merge_extract(_get_warehouse(options), _read_extract(options))


def _rebuild_mart(options: Namespace) -> None:
    """Fully rebuild the mart from the stored star schema; run this after a merge."""
    warehouse = _get_warehouse(options).laid_out_like(FACT_TRANSACTION)
    warehouse.create_layers()
    build.write_mart(warehouse, warehouse.star())


def _refresh_months(options: Namespace) -> None:
    """Rebuild the mart for the months in a clean extract, using only that extract."""
    extract_df = materialize(_read_extract(options), "extract")
    print(
        "refreshed:",
        *incremental.refresh_mart_months(_get_warehouse(options), extract_df),
    )


def _run_checks(options: Namespace) -> int:
    """Run the ten quality checks; the exit status is 3 if any fails."""
    warehouse = _get_warehouse(options)
    staging_df = warehouse.read(STAGING)
    mart_df = warehouse.read(PAYMENT_MART)
    results = analysis.run_quality_checks(
        staging_df, warehouse.star(), mart_df, options.output
    )
    _preview({"scorecard": results["scorecard"]})
    return 0 if results["scorecard"].where("NOT passed").isEmpty() else CHECK_FAILED


def _run_analyses(options: Namespace) -> None:
    """Write the twenty analyses of the mart."""
    layers = map(
        _get_warehouse(options).read, (STAGING, FACT_TRANSACTION, PAYMENT_MART)
    )
    _preview(analysis.run_analyses(*layers, options.output))


def _export_dashboard(options: Namespace) -> None:
    """Write the dashboard's extract."""
    mart_df = _get_warehouse(options).read(PAYMENT_MART)
    _preview({"dashboard_extract": analysis.refresh_dashboard(mart_df, options.output)})


def _sql(options: Namespace) -> None:
    """Run SQL on the warehouse's tables, such as mart.operations_payment_mart."""
    warehouse = _get_warehouse(options)
    warehouse.register()
    _output_result("result", warehouse.spark.sql(options.statement), options.save)


def _run_stream(options: Namespace) -> None:
    """Update a table from a file stream, resuming from its checkpoint."""
    job_factory, schema = STREAMS[options.job]
    job = job_factory(
        read_landing_stream(_get_spark(options), options.landing, schema), options.table
    )
    job.start(options.interval).awaitTermination()
    _output_result(options.job, job.read(), options.save)


def _run_alerts(options: Namespace) -> None:
    """Alert on incoming overdue transactions for policies marked as lapsed in the warehouse."""
    facts_df = read_landing_stream(_get_spark(options), options.landing, schemas.FACT)
    job = jobs.high_priority_alerts(
        facts_df, _get_warehouse(options).read(DIM_POLICY), options.table
    )
    job.start(options.interval).awaitTermination()
    _output_result("alerts", job.read(), options.save)


def _list_queries(_: Namespace) -> None:
    """List the named queries and their descriptions."""
    for name, query in named_queries().items():
        print(f"{name}: {describe_query(query)}")


def _run_query(options: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    query = named_queries()[options.name]
    query_kwargs = {"output": options.output} if writes_output(query) else {}
    _output_result(
        options.name,
        query(_get_spark(options), options.data_dir, **query_kwargs),
        options.save,
    )


COMMANDS: dict[str, tuple[Callable[[Namespace], int | None], Sequence[str]]] = {
    "clean": (_run_clean, (*_FEED, "output")),
    "build": (_run_build, ("extract", *_NEW_WAREHOUSE, "output")),
    "run": (_run_pipeline, (*_FEED, *_NEW_WAREHOUSE, "output")),
    "merge": (_run_merge, ("extract", *_WAREHOUSE)),
    "mart": (_rebuild_mart, _WAREHOUSE),
    "refresh-months": (_refresh_months, ("extract", *_WAREHOUSE)),
    "check": (_run_checks, (*_WAREHOUSE, "output")),
    "analyse": (_run_analyses, (*_WAREHOUSE, "output")),
    "dashboard": (_export_dashboard, (*_WAREHOUSE, "output")),
    "sql": (_sql, (*_WAREHOUSE, "statement", "--save")),
    "stream": (_run_stream, ("job", "landing", "table", "--interval", "--save")),
    "alerts": (_run_alerts, ("landing", *_WAREHOUSE, "table", "--interval", "--save")),
    "list": (_list_queries, ()),
    "query": (_run_query, ("name", "data_dir", "--output", "--save")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="duebook", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.set_defaults(by_month=False, build_id=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def _get_spark(options: Namespace) -> SparkSession:
    pairs = (setting.partition("=") for setting in options.conf)
    settings = {name: value for name, _, value in pairs}
    return SparkSession.getActiveSession() or build_session(settings=settings)


def _ingest_feed(options: Namespace) -> tuple[DataFrame, Sequence[str]]:
    """Return the raw records and their ordering columns, writing any reject or quarantine output."""
    spark = _get_spark(options)
    source = options.source
    if options.format == "parquet":
        raw_df = spark.read.schema(schemas.RAW_FEED).parquet(source)
        order_cols = cleaning.FEED_ORDER
    else:
        raw_df = feed.ingest_files(spark, source, options.output)
        order_cols = deliveries.LINE_ORDER

    raw_df = cleaning.normalize_dates(raw_df, options.date_layout)
    if options.quarantine:
        feed.quarantine(raw_df, options.output, order_cols)
    return raw_df, order_cols


def _read_extract(options: Namespace) -> DataFrame:
    return csv_files.read_clean_csv(_get_spark(options), options.extract)


def _get_warehouse(options: Namespace) -> Warehouse:
    layout = {
        "prefix": options.prefix,
        "by_month": options.by_month,
        "build_id": options.build_id,
    }
    return Warehouse(_get_spark(options), options.warehouse, **layout)


def _output_result(name: str, df: DataFrame, output_dir: str | None) -> None:
    _preview(write_results({name: df}, output_dir) if output_dir else {name: df})


def _preview(results: Mapping[str, DataFrame]) -> None:
    for name, df in results.items():
        if name != build.MART_SUMMARY:
            print(name)
            df.show(PREVIEW_ROWS, truncate=40)
