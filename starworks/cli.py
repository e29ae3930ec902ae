"""The command line: one command for each job that a scheduler or an analyst would start."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import get_args

from pyspark.sql import DataFrame

from starworks.plans.stored import export_report, run_gold_report
from starworks.plans.warehouse import Warehouse
from starworks.quality.warehouse_audit import audit_warehouse
from starworks.queries import all_queries
from starworks.schemas import ENTITY_SCHEMAS
from starworks.session import build_session
from starworks.sources.files import DATA_FILE_GLOB
from starworks.streaming.ingest import SchemaDriftMode


def _open(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.prefix)


def _open_warehouse(options: Namespace) -> Warehouse:
    schemas = {} if options.infer_schemas else ENTITY_SCHEMAS
    feeds = schemas, options.drift, options.files
    return Warehouse(build_session(), options.warehouse, options.prefix, *feeds)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def load(options: Namespace) -> None:
    """Take new files through all layers, and print the validation report."""
    _open_warehouse(options).load(options.source, options.run_time).show(truncate=False)


def ingest(options: Namespace) -> None:
    """Take one entity's new files into bronze."""
    _open_warehouse(options).ingest(options.entity, options.source)


def rebuild(options: Namespace) -> None:
    """Clean one entity's bronze rows again, and carry the new values into gold."""
    changed = {options.entity: dict(options.rule)}
    _open(options).rebuild(changed, options.run_time).show(truncate=False)


def erase(options: Namespace) -> None:
    """Erase customers' personal data, and list the folders that must then be deleted."""
    warehouse = _open(options)
    for folder in warehouse.erase(
        warehouse.spark.read.parquet(options.requests), options.run_time
    ):
        print(folder)


def validate(options: Namespace) -> None:
    """Audit the stored tables, and fail on dangling keys and on doubled or missing lines."""
    audit = audit_warehouse(build_session(), options.warehouse)
    audit.counts.show()
    checks = audit.checks.collect()
    for name, failed, amount in checks:
        print(f"{name:24}{failed:>14} rows{amount:>22}")
    # A null key only waits for its member.
    if broken := [
        name for name, failed, _ in checks if failed and not name.startswith("null_")
    ]:
        raise SystemExit(f"Failed checks: {', '.join(broken)}")


def report(options: Namespace) -> None:
    """Run a query over the gold tables of the last finished load, or export its result."""
    arguments = build_session(), options.warehouse, options.query
    if options.export:
        exported = export_report(*arguments, options.export)
        print(f"{exported.table.path}/{exported.folders[0]}")
    else:
        run_gold_report(*arguments).show(options.rows, truncate=False)


def backfill(options: Namespace) -> None:
    """Reload one year of the fact, and print the validation report."""
    _open(options).backfill(options.year, options.run_time).show(truncate=False)


def compact(options: Namespace) -> None:
    """Rewrite small files into large ones."""
    _open(options).compact()


def unused(options: Namespace) -> None:
    """List the folders that are safe to delete."""
    for folder in _open(options).unused_folders(options.keep_loads):
        print(folder)


def sql(options: Namespace) -> None:
    """Run a statement over the warehouse's named tables."""
    _write_or_show(_open(options).spark.sql(options.statement), options)


def queries(options: Namespace) -> None:
    """List the queries."""
    summaries = {
        name: run.__doc__.splitlines()[0] for name, run in all_queries().items()
    }
    print("\n".join(f"{name:32}{summaries[name]}" for name in sorted(summaries)))


def query(options: Namespace) -> None:
    """Run one of the listed queries."""
    _write_or_show(
        all_queries()[options.name](build_session(), options.folder), options
    )


def _build_parser() -> ArgumentParser:
    stored, delivered, timed, printed, written = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    stored.add_argument(
        "warehouse", help="folder of the bronze, silver and gold tables"
    )
    stored.add_argument(
        "--prefix", default="", help="put before the SQL namespaces, such as dev_"
    )
    delivered.add_argument(
        "source", help="folder with one subfolder of Parquet files per entity"
    )
    delivered.add_argument(
        "--drift",
        choices=get_args(SchemaDriftMode),
        default="rescue",
        help="what to do with files that differ from the saved schema (default: rescue)",
    )
    delivered.add_argument(
        "--infer-schemas",
        action="store_true",
        help="take each feed's schema from its first files",
    )
    delivered.add_argument(
        "--files",
        default=DATA_FILE_GLOB,
        help=f"glob for the files to take (default: {DATA_FILE_GLOB})",
    )
    timed.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="time for audit columns and the load log (default: now, in UTC)",
    )
    printed.add_argument(
        "--rows", type=int, default=100, help="how many result rows to print"
    )
    written.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )

    parser = ArgumentParser(
        prog="starworks", description="Load and query a retail warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(run.__name__, help=run.__doc__, parents=parents)
        added.set_defaults(run=run)
        return added

    command(load, stored, delivered, timed)
    command(ingest, stored, delivered).add_argument("entity", choices=ENTITY_SCHEMAS)
    rebuilding = command(rebuild, stored, timed)
    rebuilding.add_argument("entity", choices=ENTITY_SCHEMAS)
    rebuilding.add_argument(
        "--rule",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "SQL"),
        help="clean a bronze column by this expression from now on",
    )
    command(erase, stored, timed).add_argument(
        "requests", help="Parquet files with a customer_id"
    )
    command(validate, stored)
    command(backfill, stored, timed).add_argument("year", type=int)
    command(compact, stored)
    command(unused, stored).add_argument(
        "--keep-loads",
        type=int,
        default=2,
        help="how many loads must stay readable (default: 2)",
    )
    reporting = command(report, stored, printed)
    reporting.add_argument(
        "query", help="SQL over fact_orders, dim_customers and dim_products"
    )
    reporting.add_argument(
        "--export", help="folder of a table that the whole result replaces"
    )
    command(sql, stored, printed, written).add_argument("statement")
    command(queries)
    one_query = command(query, printed, written)
    one_query.add_argument("name", choices=all_queries(), metavar="name")
    one_query.add_argument(
        "folder", help="a loaded warehouse, or a folder of feed exports"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Results go to standard output and progress to standard error."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starworks").setLevel(logging.INFO)
    options.run(options)
