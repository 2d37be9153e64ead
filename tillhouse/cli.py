"""Run warehouse jobs and predefined queries from a shell or a scheduler."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.daily import build_daily_report
from tillhouse.periods import Period, parse_day
from tillhouse.plans.backfill import publish_backfill
from tillhouse.plans.cumulative import refresh_cumulative_report
from tillhouse.plans.fact_loads import WindowLoad, append_window, reload_window
from tillhouse.plans.initial_build import build_warehouse
from tillhouse.plans.lookups import DeliveredLookups
from tillhouse.plans.maintenance import maintain_warehouse
from tillhouse.plans.merges import merge_coupons, merge_traffic
from tillhouse.plans.monthly import MonthlyJob
from tillhouse.plans.reporting import build_report, publish_report
from tillhouse.plans.views import register_warehouse
from tillhouse.schemas import COUPONS, FACTS, LOOKUPS, REPORT_REQUESTS, TRAFFIC_FEED
from tillhouse.session import build_session
from tillhouse.sources.database import SERVING_CONF_PREFIX, SOURCE_CONF_PREFIX, Database
from tillhouse.sources.dataset import WAREHOUSE_PREFIX, Dataset
from tillhouse.sources.delimited import STRICT_REJECT_LIMIT
from tillhouse.sources.external import ExternalTables
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.counter_feed import CounterSessions, FeedIngest, HourlyTraffic
from tillhouse.streaming.coupons import CouponFileIngest, CouponReuse
from tillhouse.streaming.run_log import ErrorBursts
from tillhouse.streaming.sales import BillMatching, DailyRevenue, LiveConversion

_QUERY_PACKAGES = ("plans", "marts", "quality", "analytics", "models", "streaming")
_FACTS = {spec.name: spec for spec in FACTS}
_LOOKUPS = {spec.name: spec for spec in LOOKUPS}
_STREAMS = {
    job.name: job
    for job in (
        FeedIngest,
        HourlyTraffic,
        CounterSessions,
        DailyRevenue,
        BillMatching,
        LiveConversion,
        CouponFileIngest,
        CouponReuse,
        ErrorBursts,
    )
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"tillhouse.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_fact_source(spark: SparkSession, args: Namespace) -> Dataset | Database:
    return Dataset(spark, args.facts) if args.facts else Database.from_settings(spark)


def _get_serving_database(spark: SparkSession, args: Namespace) -> Database | None:
    return (
        Database.from_settings(spark, SERVING_CONF_PREFIX) if args.to_database else None
    )


def _declare_external_tables(spark: SparkSession, args: Namespace) -> ExternalTables:
    """Declare external tables for the sources given in the arguments and Spark configuration."""
    tables = ExternalTables(spark)
    if args.deliveries:
        tables.declare_files(args.deliveries)
    if args.facts or spark.conf.get(SOURCE_CONF_PREFIX + "url", None):
        tables.declare_facts(_get_fact_source(spark, args))
    return tables


def _get_lookup_source(args: Namespace) -> DeliveredLookups:
    return DeliveredLookups(args.deliveries, args.reject_limit)


def _get_fact_loader(args: Namespace) -> Callable[..., WindowLoad]:
    return append_window if args.append else reload_window


def _init(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a warehouse from scratch and publish the report."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.bill_buckets:
        warehouse.colocate_bills(args.bill_buckets)
    return build_warehouse(
        warehouse,
        _get_lookup_source(args),
        _get_fact_source(spark, args),
        args.start,
        args.end,
    )


def _monthly(spark: SparkSession, args: Namespace) -> dict[str, int]:
    """Run or resume the monthly job for a date."""
    job = MonthlyJob(
        Warehouse(spark, args.warehouse),
        _get_lookup_source(args),
        _get_fact_source(spark, args),
        _get_fact_loader(args),
        retry_delay_seconds=args.retry_delay,
    )
    return job.run(args.date, args.redo)


def _load_lookup(spark: SparkSession, args: Namespace) -> int:
    """Overwrite one lookup table from the delivered files."""
    return _get_lookup_source(args).reload(
        Warehouse(spark, args.warehouse), _LOOKUPS[args.lookup], None
    )


def _load_facts(spark: SparkSession, args: Namespace) -> WindowLoad:
    """Load a date window of one fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    load_window = _get_fact_loader(args)
    return load_window(
        warehouse,
        _get_fact_source(spark, args),
        _FACTS[args.table],
        args.start,
        args.end,
        date_column=args.date_column,
    )


def _report(spark: SparkSession, args: Namespace) -> int:
    """Build the store report for a period."""
    return build_report(Warehouse(spark, args.warehouse), args.start, args.end)


def _publish(spark: SparkSession, args: Namespace) -> int:
    """Copy a built report to the serving table."""
    return publish_report(
        Warehouse(spark, args.warehouse),
        args.start,
        args.end,
        _get_serving_database(spark, args),
    )


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build and publish the store report for every period in report_requests."""
    requests = Dataset(spark, args.data).read(REPORT_REQUESTS)
    return publish_backfill(
        Warehouse(spark, args.warehouse),
        requests,
        database=_get_serving_database(spark, args),
    )


def _maintain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the fact tables, log removable directories, and report data skew."""
    return maintain_warehouse(Warehouse(spark, args.warehouse)).segments


def _daily(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the daily store report for a date range."""
    return build_daily_report(
        Warehouse(spark, args.warehouse), days=Period(args.start, args.end)
    )


def _cumulative(spark: SparkSession, args: Namespace) -> int:
    """Add the month containing the given date to the cumulative report."""
    return refresh_cumulative_report(Warehouse(spark, args.warehouse), args.date)


def _merge_traffic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the counter feed into the footfall table, and count its rows by origin."""
    feed = Dataset(spark, args.data).read(TRAFFIC_FEED)
    return (
        merge_traffic(Warehouse(spark, args.warehouse), feed).groupBy("origin").count()
    )


def _merge_coupons(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the delivered coupon files into the coupon table, and count its rows by origin."""
    lines = DeliveredLookups(args.deliveries).lines(spark, COUPONS)
    return (
        merge_coupons(Warehouse(spark, args.warehouse), lines).groupBy("origin").count()
    )


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a streaming job."""
    job = _STREAMS[args.stream].on(
        Dataset(spark, args.data), Warehouse(spark, args.warehouse)
    )
    job.start(args.every).awaitTermination()
    return job.result()


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL on the warehouse's tables."""
    register_warehouse(Warehouse(spark, args.warehouse))
    return spark.sql(args.statement)


def _sql_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL on the sources as external tables (coupons_ext, bills_item_ext, etc.)."""
    _declare_external_tables(spark, args)
    return spark.sql(args.statement)


def _preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show ten rows of a source to verify access before a load."""
    return _declare_external_tables(spark, args).preview(
        (_FACTS | _LOOKUPS)[args.source]
    )


def _check_sources(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count rows, malformed lines and rejected files in all seven sources without ingesting them."""
    return _declare_external_tables(spark, args).check()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of source tables, or on a warehouse's tables."""
    return discover_queries()[args.name](spark, args.data)


_SOURCE_OPTIONS = "--deliveries --reject-limit --facts"
# Maps each command to its handler and arguments. A trailing "?" makes a required argument optional.
_COMMANDS = {
    "init": (
        _init,
        f"--warehouse {_SOURCE_OPTIONS} --start --end --bill-buckets --output --rows",
    ),
    "monthly": (
        _monthly,
        f"--warehouse {_SOURCE_OPTIONS} --date --append --redo --retry-delay",
    ),
    "load-lookup": (_load_lookup, "lookup --warehouse --deliveries --reject-limit"),
    "load-facts": (
        _load_facts,
        "table --warehouse --facts --start --end --append --date-column",
    ),
    "report": (_report, "--warehouse --start --end"),
    "publish": (_publish, "--warehouse --start --end --to-database"),
    "backfill": (_backfill, "--warehouse --data --to-database --output --rows"),
    "maintain": (_maintain, "--warehouse --output --rows"),
    "daily": (_daily, "--warehouse --start --end"),
    "cumulative": (_cumulative, "--warehouse --date"),
    "merge-traffic": (_merge_traffic, "--warehouse --data --output --rows"),
    "merge-coupons": (_merge_coupons, "--warehouse --deliveries --output --rows"),
    "stream": (_stream, "stream --warehouse --data --every --output --rows"),
    "sql": (_sql, "statement --warehouse --output --rows"),
    "sql-files": (_sql_files, "statement --deliveries --facts --output --rows"),
    "preview": (_preview, "source --deliveries? --facts --output --rows"),
    "check-sources": (_check_sources, "--deliveries --facts --output --rows"),
    "query": (_query, "name --data --output --rows"),
}


def _build_parser() -> argparse.ArgumentParser:
    date_option = {
        "required": True,
        "type": parse_day,
        "help": "yyyyMMdd or yyyy-MM-dd",
    }
    options = {
        "table": {"choices": _FACTS},
        "lookup": {"choices": _LOOKUPS},
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
        "stream": {
            "choices": _STREAMS,
            "metavar": "stream",
            "help": "one of %(choices)s",
        },
        "source": {"choices": _FACTS | _LOOKUPS},
        "statement": {},
        "--warehouse": {"required": True, "help": "the warehouse's folder"},
        "--data": {
            "required": True,
            "help": f"folder of <table>.parquet sources, or {WAREHOUSE_PREFIX}<folder>",
        },
        "--deliveries": {"required": True, "help": "folder with lookups/ and coupons/"},
        "--reject-limit": {
            "type": int,
            "default": STRICT_REJECT_LIMIT,
            "help": "malformed lines at which a file is refused",
        },
        "--facts": {
            "help": f"folder of <table>.parquet facts; without it, the database at {SOURCE_CONF_PREFIX}url"
        },
        "--start": date_option,
        "--end": date_option,
        "--date": date_option,
        "--date-column": {
            "help": "the column that the window applies to, if not the table's own"
        },
        "--bill-buckets": {
            "type": int,
            "help": "store bill headers and lines in this many buckets by bill number",
        },
        "--append": {
            "action": "store_true",
            "help": "add the window's rows instead of replacing its days",
        },
        "--to-database": {
            "action": "store_true",
            "help": f"also copy it to the database at {SERVING_CONF_PREFIX}url",
        },
        "--redo": {
            "default": "",
            "metavar": "NAME",
            "help": "run a finished date anew, under this name",
        },
        "--retry-delay": {
            "type": float,
            "default": 300,
            "help": "seconds before a failed step is tried again",
        },
        "--every": {
            "help": "keep running at an interval such as '5 minutes' instead of stopping once caught up"
        },
        "--output": {
            "help": "write the result to this new Parquet folder instead of showing it"
        },
        "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
    }
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            flag = argument.removesuffix("?")
            subparser.add_argument(
                flag,
                **options[flag] | ({} if flag == argument else {"required": False}),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if not isinstance(result, DataFrame):
        print(result)
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
