"""Run pipeline jobs and table maintenance from the command line."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from paystrata import pipeline
from paystrata.bronze.ingest import BronzeLoader
from paystrata.operators import layout
from paystrata.operators.skipping import enable_bloom_filter
from paystrata.plans.catalog import discover_plans
from paystrata.quality.gate import CriticalRuleMissed
from paystrata.records import PAYMENT_SCHEMA
from paystrata.session import build_session
from paystrata.silver.job import ORDER_LINES, PAYMENTS, PRODUCTS, SilverJob
from paystrata.sources.landing import LandingZone
from paystrata.storage.lakehouse import LAYERS, Lakehouse, LayerNotEmptyError
from paystrata.storage.table import MissingTableError, Table

log = logging.getLogger(__name__)

EXIT_HALTED = 3
MAX_DISPLAY_ROWS = 50

_ENTITIES = {entity.name: entity for entity in (PAYMENTS, ORDER_LINES, PRODUCTS)}
_GOLD_TABLES = {
    pipeline.CATEGORY_METRICS: pipeline.build_category_table,
    pipeline.DAILY_REVENUE: pipeline.build_daily_revenue,
}


def _open_lakehouse(args: Namespace) -> Lakehouse:
    return Lakehouse(build_session(args.master), args.lake, args.name)


def _open_lakehouse_with_views(args: Namespace) -> Lakehouse:
    """Open the lakehouse and register its views, which a session-scoped catalog does not persist."""
    lake = _open_lakehouse(args)
    lake.set_up()
    return lake


def _get_table(args: Namespace) -> Table:
    return _open_lakehouse(args).table(args.layer, args.entity)


def _preserve_bloom_filters(args: Namespace) -> AbstractContextManager[None]:
    """Enable Bloom filters while rewriting a silver table, so that small merges can still skip files."""
    if args.layer == "silver" and args.entity in _ENTITIES:
        return enable_bloom_filter(
            _open_lakehouse(args).spark, _ENTITIES[args.entity].keys[0]
        )
    return nullcontext()


def _show_or_write(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=40)


def run(args: Namespace) -> None:
    """Run the payments pipeline from landed files through bronze, the quality gate, silver and gold."""
    _show_or_write(
        pipeline.run_payments(
            _open_lakehouse(args),
            LandingZone(PAYMENTS.name, args.folder, schema=PAYMENT_SCHEMA),
        )
    )


def bronze(args: Namespace) -> None:
    """Ingest new files from a landing directory into bronze."""
    lake = _open_lakehouse(args)
    schema = (
        PAYMENT_SCHEMA
        if args.schema == "payment"
        else args.schema and StructType.fromDDL(args.schema)
    )
    zone_kwargs = {
        "options": dict(opt.split("=", 1) for opt in args.option),
        "evolve": args.evolve,
        "nested": args.nested,
    }
    zone = LandingZone(
        args.source, args.folder, args.format, schema, args.multi_line, **zone_kwargs
    )
    loader = BronzeLoader(lake, zone)
    rows_written = (
        loader.load_stream(every=args.every)
        if args.mode == "stream"
        else loader.load_batch(args.mode)
    )
    print(f"{rows_written} rows written")


def silver(args: Namespace) -> None:
    """Deduplicate, cast, validate and merge an entity's new bronze rows into silver."""
    job = SilverJob(_open_lakehouse(args), _ENTITIES[args.entity], args.source_table)
    print(job.run(full=args.full, halt=not args.no_halt))


def gold(args: Namespace) -> None:
    """Refresh a gold table from silver."""
    _show_or_write(_GOLD_TABLES[args.table](_open_lakehouse(args)))


def tables(args: Namespace) -> None:
    """List the tables of all layers with their row counts."""
    lake = _open_lakehouse_with_views(args)
    for layer in LAYERS:
        for entity in lake.entities(layer):
            print(f"{layer}.{entity}: {lake.row_count(layer, entity)} rows")


def sql(args: Namespace) -> None:
    """Query the tables, which are named <name>_<layer>.<entity>."""
    _show_or_write(
        _open_lakehouse_with_views(args).spark.sql(args.statement), args.output
    )


def adopt(args: Namespace) -> None:
    """Register existing Parquet data as a table without copying it."""
    _get_table(args).adopt(args.parquet)


def compact(args: Namespace) -> None:
    """Compact a table's small files into larger ones."""
    with _preserve_bloom_filters(args):
        print(f"{layout.compact(_get_table(args))} files replaced")


def cluster(args: Namespace) -> None:
    """Cluster a table by the given columns so that filters on them can skip files."""
    with _preserve_bloom_filters(args):
        layout.rewrite_table(
            _get_table(args),
            lambda df: layout.cluster_by_range(
                df, args.columns, layout.estimate_file_count(df)
            ),
        )


def obsolete(args: Namespace) -> None:
    """List the directories a table no longer references, without deleting them."""
    for folder in _get_table(args).unused_folders():
        print(folder)


def truncate(args: Namespace) -> None:
    """Remove all rows from a table and keep its schema."""
    _get_table(args).truncate()


def drop(args: Namespace) -> None:
    """Drop a table if it exists."""
    _get_table(args).drop()


def teardown(args: Namespace) -> None:
    """Drop a layer's tables and namespace, then list the directories that can be deleted."""
    for folder in _open_lakehouse_with_views(args).tear_down(args.layer):
        print(folder)


def plans(args: Namespace) -> None:
    """List the built-in plans."""
    for name, plan_fn in sorted(discover_plans().items()):
        print(f"{name}: {inspect.getdoc(plan_fn).splitlines()[0]}")


def plan(args: Namespace) -> None:
    """Run a built-in plan on a directory of Parquet tables."""
    _show_or_write(
        discover_plans()[args.name](build_session(args.master), args.data_dir),
        args.output,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="paystrata", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    lake_parser = ArgumentParser(add_help=False)
    lake_parser.add_argument("lake", help="the root folder of the lakehouse")
    lake_parser.add_argument(
        "--name",
        default="lake",
        help="its namespaces are <name>_bronze, _silver and _gold",
    )
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; else the first rows show",
    )
    table_parser = ArgumentParser(add_help=False, parents=[lake_parser])
    table_parser.add_argument("layer", choices=LAYERS)
    table_parser.add_argument("entity")

    def add_command(
        action: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            action.__name__,
            parents=parents,
            help=action.__doc__,
            description=action.__doc__,
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command(run, lake_parser).add_argument("folder", help="the landing root")

    command = add_command(bronze, lake_parser)
    command.add_argument(
        "source", help="the source's name, and that of its bronze table"
    )
    command.add_argument("folder", help="the landing root")
    command.add_argument("--format", default="json")
    command.add_argument(
        "--schema",
        help="'payment' or DDL such as 'id bigint, name string'; inferred if left out",
    )
    command.add_argument(
        "--multi-line", action="store_true", help="JSON files are whole documents"
    )
    command.add_argument(
        "--evolve", action="store_true", help="turn new keys into new columns"
    )
    command.add_argument(
        "--nested",
        action="store_true",
        help="store JSON objects and arrays as nested columns",
    )
    command.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for Spark's reader",
    )
    command.add_argument(
        "--mode", choices=("append", "overwrite", "stream"), default="append"
    )
    command.add_argument(
        "--every", help="keep the stream running at an interval such as '1 minute'"
    )

    command = add_command(silver, lake_parser)
    command.add_argument("entity", choices=_ENTITIES)
    command.add_argument(
        "--source-table", help="a catalog table to read in place of bronze"
    )
    command.add_argument(
        "--full", action="store_true", help="read all of bronze, whatever the watermark"
    )
    command.add_argument(
        "--no-halt",
        action="store_true",
        help="quarantine the rows of a critical miss and go on",
    )

    add_command(gold, lake_parser).add_argument("table", choices=_GOLD_TABLES)
    add_command(tables, lake_parser)
    add_command(sql, lake_parser, output_parser).add_argument("statement")
    add_command(adopt, table_parser).add_argument("parquet")
    add_command(compact, table_parser)
    add_command(cluster, table_parser).add_argument("columns", nargs="+")
    add_command(obsolete, table_parser)
    add_command(truncate, table_parser)
    add_command(drop, table_parser)
    add_command(teardown, lake_parser).add_argument("layer", choices=LAYERS)
    add_command(plans)

    command = add_command(plan, output_parser)
    command.add_argument("name", choices=discover_plans(), metavar="name")
    command.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 3 if a critical quality rule halted it."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("paystrata").setLevel(logging.INFO)
    try:
        args.action(args)
    except CriticalRuleMissed as violation:
        log.error("load halted: %s", violation)
        return EXIT_HALTED
    except (MissingTableError, LayerNotEmptyError) as error:
        log.error("%s", error)
        return 1
    return 0
