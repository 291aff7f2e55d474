"""Command-line entry points, intended to be run by a scheduler.

Every command exits with 0 on success and a non-zero status on failure, and is safe to rerun.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from parcelpace.catalog import discover_queries
from parcelpace.plans.quality import gate
from parcelpace.plans.star.dimensions import (
    ADDRESS_DIMENSIONS,
    CUSTOMER_DIMENSION,
    DIMENSIONS,
    SELLER_DIMENSION,
)
from parcelpace.reports.dashboard import refresh_dashboard
from parcelpace.reports.exploration import run_studies
from parcelpace.risk import evaluation, scoring
from parcelpace.risk.model import DelayModel
from parcelpace.schemas import SchemaMismatch
from parcelpace.session import tune_shuffle_partitions, start_session
from parcelpace.sources.archives import read_archives
from parcelpace.sources.exports import Exports, MissingExport, read_all_changes
from parcelpace.storage.paths import SharedPath
from parcelpace.streaming.alerts import LateDeliveryAlerts
from parcelpace.streaming.figures import (
    LoadQualityLog,
    MonthlyDelayTrend,
    ReviewScoreTrend,
)
from parcelpace.streaming.inbox import ArchiveInbox
from parcelpace.streaming.job import StreamJob
from parcelpace.streaming.scoring import DelayScoring
from parcelpace.streaming.warehouse import DimensionRefresh, FactRefresh
from parcelpace.warehouse import export_merge, restatement
from parcelpace.warehouse.audit import AuditFailed, audit_warehouse, require_no_findings
from parcelpace.warehouse.export_diff import (
    LoadConflict,
    capture_address_changes,
    capture_changes,
)
from parcelpace.warehouse.history import order_history
from parcelpace.warehouse.load import load_archives, load_exports
from parcelpace.warehouse.refresh import OrderRefresh
from parcelpace.warehouse.tables import NotAQuery, NotLoaded, Warehouse

log = logging.getLogger("parcelpace")

_MAX_DISPLAY_ROWS = 50
_DATA_ARGUMENTS = ("source", "archives", "warehouse", "changes", "later")
_EXPECTED_ERRORS = (
    AuditFailed,
    LoadConflict,
    MissingExport,
    NotAQuery,
    NotLoaded,
    SchemaMismatch,
    gate.QualityGateFailed,
)
_STREAM_JOBS = (
    "fact",
    "customers",
    "sellers",
    "quality",
    "trend",
    "reviews",
    "alerts",
    "scores",
)
_ADDRESS_DIMENSIONS = dict(zip(("customers", "sellers"), ADDRESS_DIMENSIONS))
_FLAGS = {"start": "--from", "end": "--to"}
_ARGUMENTS: dict[str, dict] = {
    "source": {"help": "folder with the seven exports, as Parquet tables or CSV files"},
    "archives": {"help": "folder of zipped CSV exports"},
    "warehouse": {"help": "folder of the warehouse tables"},
    "changes": {"help": "Parquet file or folder of whole rows with their load_seq"},
    "earlier": {"help": "folder with the previous export"},
    "later": {"help": "folder with the current export"},
    "feed": {"help": "folder that collects the loads of one export's changes"},
    "party": {"choices": list(_ADDRESS_DIMENSIONS)},
    "number": {"type": int, "help": "number of this load of changes"},
    "customers": {
        "help": "Parquet file or folder of changed customers with their load_seq"
    },
    "sellers": {
        "help": "Parquet file or folder of changed sellers with their load_seq"
    },
    "order_ids": {
        "help": "Parquet file or folder with the order_id of each corrected order"
    },
    "updates": {
        "help": "folder with any of order_updates, customer_updates and seller_updates"
    },
    "arrivals": {"help": "folder in which new files arrive"},
    "target": {"help": "folder of the job's tables and its checkpoint"},
    "output": {"help": "folder for the results"},
    "model": {
        "help": "folder of a saved delay model; the fact defaults to that of its last load"
    },
    "database": {"help": "name of the catalog database"},
    "statement": {"help": "a Spark SQL query over the four warehouse tables"},
    "name": {"help": "name of a query, as 'list' shows it"},
    "dimension": {"choices": [dimension.name for dimension in DIMENSIONS]},
    "job": {"choices": _STREAM_JOBS},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "first purchase time that is held out",
    },
    "sound_only": {
        "action": "store_true",
        "help": "quarantine orders delivered before purchase",
    },
    "load_seq": {"type": int, "help": "last load of changes that the exports include"},
    "start": {
        "type": datetime.fromisoformat,
        "help": "first purchase time that counts",
    },
    "end": {
        "type": datetime.fromisoformat,
        "help": "first purchase time that no longer counts",
    },
    "single_line": {"action": "store_true", "help": "no CSV field holds a line break"},
    "every": {
        "help": "keep running at an interval such as '1 hour'; else catch up and stop"
    },
    "file_format": {
        "choices": ["parquet", "csv"],
        "help": "format of the arriving files",
    },
    "files_per_batch": {"type": int, "help": "most files to take into one batch"},
}


def check(spark: SparkSession, exports: Exports) -> None:
    """Run the quality gate on the orders; fail on duplicate order ids."""
    log.info("passed: %s", gate.enforce_quality_gate(exports.orders))


def quarantine(spark: SparkSession, exports: Exports, output: str) -> None:
    """Split the orders into a clean table and a quarantine table."""
    _, rejected_df = gate.quarantine(exports.orders, output)
    log.info("%d orders are in quarantine", rejected_df.count())


def load(
    spark: SparkSession,
    exports: Exports,
    warehouse: str,
    sound_only: bool = False,
    load_seq: int = 0,
) -> None:
    """Validate the exports, then load the dimensions and the scored fact table."""
    tables = Warehouse(spark, warehouse)
    load_exports(exports, tables, sound_only, load_seq)
    tables.summary().show()


def load_zipped(
    spark: SparkSession,
    archives: str,
    warehouse: str,
    sound_only: bool = False,
    load_seq: int = 0,
) -> None:
    """Extract new archives, then validate and load the combined exports."""
    tables = Warehouse(spark, warehouse)
    load_archives(read_archives(spark, archives), tables, sound_only, load_seq)
    tables.summary().show()


def merge_dimension(
    spark: SparkSession, dimension: str, changes: str, warehouse: str
) -> None:
    """Merge late-arriving changes into a dimension."""
    table = Warehouse(spark, warehouse).dimensions[dimension]
    table.merge(spark.read.parquet(changes))


def merge_orders(
    spark: SparkSession,
    exports: Exports,
    changes: str,
    warehouse: str,
    model: str | None = None,
) -> None:
    """Upsert orders into the fact table, rewriting only the affected month partitions."""
    refresh = OrderRefresh.of_fact(
        exports, Warehouse(spark, warehouse), _load_saved_model(spark, model)
    )
    refresh.seed()
    log.info("rewrote months %s", refresh.merge(spark.read.parquet(changes)))


def diff_orders(
    spark: SparkSession, earlier: str, later: str, number: int, feed: str
) -> None:
    """Diff two full order exports and publish the result as one change feed load."""
    snapshots = (
        Exports.open(spark, path, check_columns=True).orders
        for path in (earlier, later)
    )
    capture_changes(*snapshots, number, feed).groupBy("change_type").count().show()


def diff_addresses(
    spark: SparkSession, party: str, earlier: str, later: str, number: int, feed: str
) -> None:
    """Diff two full customer or seller exports and publish the result as one change feed load."""
    address_dim = _ADDRESS_DIMENSIONS[party]
    snapshots = (
        Exports.open(spark, path, check_columns=True) for path in (earlier, later)
    )
    dfs = (snapshot[address_dim.dimension.export] for snapshot in snapshots)
    capture_address_changes(*dfs, address_dim, number, feed).groupBy(
        "change_type"
    ).count().show()


def merge_export(
    spark: SparkSession,
    earlier: str,
    later: str,
    number: int,
    warehouse: str,
    model: str | None = None,
) -> None:
    """Merge the diff of two full exports into the warehouse, rewriting only what changed."""
    snapshots = (
        Exports.open(spark, path, check_columns=True) for path in (earlier, later)
    )
    export_merge.merge_export(
        *snapshots, Warehouse(spark, warehouse), number, _load_saved_model(spark, model)
    )


def restate_routes(
    spark: SparkSession,
    warehouse: str,
    customers: str | None = None,
    sellers: str | None = None,
    model: str | None = None,
    output: str | None = None,
) -> None:
    """Merge address changes and restate the affected states and routes in the fact table."""
    changes = (path and spark.read.parquet(path) for path in (customers, sellers))
    tables = Warehouse(spark, warehouse)
    _write_or_show(
        restatement.restate_routes(tables, *changes, _load_saved_model(spark, model)),
        output,
    )


def restate_lines(
    spark: SparkSession,
    exports: Exports,
    order_ids: str,
    warehouse: str,
    number: int | None = None,
    model: str | None = None,
) -> None:
    """Restate the given orders' lines; the source needs only items, products and translations."""
    order_ids_df = spark.read.parquet(order_ids)
    input_dfs = order_ids_df, exports.items, exports.products, exports.translations
    tables = Warehouse(spark, warehouse)
    months = restatement.restate_lines(
        tables, *input_dfs, number, _load_saved_model(spark, model)
    )
    log.info("rewrote months %s", months)


def audit(
    spark: SparkSession,
    exports: Exports,
    warehouse: str,
    output: str,
    updates: str | None = None,
) -> None:
    """Reconcile the warehouse with its sources and write the findings; fail if there are any."""
    changes = {} if updates is None else read_all_changes(spark, updates)
    require_no_findings(
        audit_warehouse(Warehouse(spark, warehouse), exports, changes, output)
    )


def inbox(
    spark: SparkSession,
    archives: str,
    warehouse: str,
    every: str | None = None,
    model: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Merge each valid zipped export into all four tables as it arrives, and log invalid ones."""
    job = ArchiveInbox(Warehouse(spark, warehouse), _load_saved_model(spark, model))
    job.start(archives, every, files_per_batch=files_per_batch).awaitTermination()


def append_history(spark: SparkSession, changes: str, warehouse: str) -> None:
    """Append order versions to the order history."""
    order_history(spark, warehouse).append(spark.read.parquet(changes))


def stream(
    spark: SparkSession,
    job: str,
    exports: Exports,
    arrivals: str,
    target: str,
    every: str | None = None,
    model: str | None = None,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> None:
    """Update a table incrementally as files arrive, resuming from the last checkpoint."""
    warehouse = Warehouse(spark, target)
    job_factories: dict[str, Callable[[], StreamJob]] = {
        "fact": lambda: FactRefresh(
            exports, warehouse, _load_saved_model(spark, model)
        ),
        "customers": lambda: DimensionRefresh(exports, warehouse, CUSTOMER_DIMENSION),
        "sellers": lambda: DimensionRefresh(exports, warehouse, SELLER_DIMENSION),
        "quality": lambda: LoadQualityLog(spark, target),
        "trend": lambda: MonthlyDelayTrend(spark, target, exports),
        "reviews": lambda: ReviewScoreTrend(spark, target, exports),
        "alerts": lambda: LateDeliveryAlerts(spark, target, exports),
        "scores": lambda: DelayScoring(spark, target, exports, model),
    }
    read_options = {"file_format": file_format, "files_per_batch": files_per_batch}
    job_factories[job]().start(arrivals, every, **read_options).awaitTermination()


def train(spark: SparkSession, exports: Exports, model: str) -> None:
    """Fit the delay model and save it to a new folder."""
    scoring.train(exports).save(spark, model)


def evaluate(
    spark: SparkSession, exports: Exports, cutoff: datetime, output: str
) -> None:
    """Fit the delay model on orders before the cutoff and evaluate it on the holdout set."""
    results = evaluation.evaluate_holdout(exports, cutoff, output)
    results["holdout_accuracy"].show()


def dashboard(
    spark: SparkSession,
    warehouse: str,
    output: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Refresh the tables for all dashboard tiles, optionally limited to a time range."""
    _write_or_show(refresh_dashboard(Warehouse(spark, warehouse), output, start, end))


def explore(spark: SparkSession, exports: Exports, output: str) -> None:
    """Run the exploratory analyses and write the tables for their charts."""
    _write_or_show(run_studies(exports, output))


def sql(
    spark: SparkSession, warehouse: str, statement: str, output: str | None = None
) -> None:
    """Run a SQL query over the warehouse tables."""
    _write_or_show(Warehouse(spark, warehouse).sql(statement), output)


def register(spark: SparkSession, warehouse: str, database: str) -> None:
    """Register the warehouse tables in the catalog for BI tools."""
    Warehouse(spark, warehouse).register(database)


def query(
    spark: SparkSession, name: str, source: str, output: str | None = None
) -> None:
    """Run a named query on a source folder."""
    _write_or_show(discover_queries()[name](spark, source), output)


def _load_saved_model(spark: SparkSession, path: str | None) -> DelayModel | None:
    return None if path is None else DelayModel.load(spark, path)


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    """Write ``df`` to a new Parquet folder, or show its first rows if no output is given."""
    if output is None:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
    else:
        df.write.parquet(output)


COMMANDS = (
    check,
    quarantine,
    load,
    load_zipped,
    merge_dimension,
    merge_orders,
    diff_orders,
    diff_addresses,
    merge_export,
    restate_routes,
    restate_lines,
    audit,
    inbox,
    append_history,
    stream,
    train,
    evaluate,
    dashboard,
    explore,
    sql,
    register,
    query,
)


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser from the command signatures; parameters with defaults become options."""
    parser = argparse.ArgumentParser(prog="parcelpace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Show the named queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            name, default = parameter.name, parameter.default
            if name == "exports":
                subparser.add_argument("source", **_ARGUMENTS["source"])
                subparser.add_argument("--single-line", **_ARGUMENTS["single_line"])
            elif default is parameter.empty:
                subparser.add_argument(name, **_ARGUMENTS[name])
            else:
                flag = _FLAGS.get(name, "--" + name.replace("_", "-"))
                subparser.add_argument(
                    flag, dest=name, default=default, **_ARGUMENTS[name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    if command is None:
        for name, function in sorted(discover_queries().items()):
            print(f"{name:34}{function.__doc__}")
        return 0
    if command is query and args["name"] not in discover_queries():
        parser.error(f"there is no query named {args['name']}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = start_session(f"parcelpace {command.__name__}")
    paths = [SharedPath(spark, args[name]) for name in _DATA_ARGUMENTS if name in args]
    tune_shuffle_partitions(spark, max(path.size() for path in paths))
    if "single_line" in args:
        source = args.pop("source")
        single_line = args.pop("single_line")
        args["exports"] = Exports.open(spark, source, True, single_line)
    try:
        command(spark, **args)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0
