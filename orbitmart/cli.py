"""The command line: build, refresh, search or query a warehouse, or run a ready-made query."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from orbitmart import session
from orbitmart.operators.checks import IntegrityError
from orbitmart.plans import flybys, telemetry, timeline
from orbitmart.plans.build import build_warehouse, refresh_warehouse
from orbitmart.plans.sql_names import publish_to_sql
from orbitmart.queries.catalog import discover_queries
from orbitmart.search.analysis import Analyzer
from orbitmart.sources.warehouse import MissingTableError, Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return 0

    try:
        result = options.action(session.start(), options)
    except (AnalysisException, IntegrityError, MissingTableError) as error:
        print(f"orbitmart {options.command} failed:\n{error}", file=sys.stderr)
        return 1
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=60)
    return 0


def _build_warehouse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the warehouse from the three CSV feeds."""
    if options.stop_words:
        analyzer = Analyzer.english(spark.read.text(options.stop_words).toDF("word"))
    else:
        analyzer = Analyzer(
            frozenset(StopWordsRemover.loadDefaultStopWords("english")), stems=True
        )
    return build_warehouse(
        Warehouse(spark, options.warehouse),
        options.plan,
        options.telemetry,
        options.dust,
        analyzer,
        plan_target=options.plan_target,
        telemetry_target=options.telemetry_target,
        strict=options.strict,
    )


def _refresh_warehouse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply a Parquet table of delivered files to a built warehouse."""
    return refresh_warehouse(
        Warehouse(spark, options.warehouse), spark.read.parquet(options.files)
    )


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Search a built timeline through its index."""
    search_df = spark.sql(
        "SELECT 0 AS search_id, :terms AS terms, :mode AS match_mode",
        args={"terms": options.terms, "mode": options.mode},
    )
    snapshot = Warehouse(spark, options.warehouse).snapshot()
    hits = timeline.search_timeline(snapshot, search_df, options.plan_target)
    return hits.drop("search_id").orderBy("time_stamp", "id")


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the warehouse's tables and the function low_time."""
    warehouse = Warehouse(spark, options.warehouse)
    publish_to_sql(warehouse.snapshot())
    if telemetry.SERIES_TABLE in warehouse.snapshot():
        flybys.register_low_time_function(warehouse.read(telemetry.SERIES_TABLE))
    return spark.sql(options.statement)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of Parquet tables."""
    return discover_queries()[options.query](spark, options.folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orbitmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, action, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in positional_args:
            subparser.add_argument(argument)
        subparser.add_argument("--show", type=int, default=20, help="rows to print")
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        return subparser

    build = add_command("build", _build_warehouse, "warehouse")
    for feed in ("plan", "telemetry", "dust"):
        build.add_argument(
            f"--{feed}", required=True, help="a CSV file or a folder of them"
        )
    build.add_argument("--stop-words", help="text file with one word per line")
    build.add_argument("--plan-target", default=timeline.TARGET)
    build.add_argument("--telemetry-target", default=telemetry.TARGET)
    build.add_argument(
        "--strict", action="store_true", help="store nothing if a row is refused"
    )

    add_command("refresh", _refresh_warehouse, "warehouse", "files")

    search = add_command("search", _search, "warehouse", "terms")
    search.add_argument("--mode", choices=["all", "any", "phrase"], default="all")
    search.add_argument("--plan-target", default=timeline.TARGET)

    add_command("sql", _run_sql, "warehouse", "statement")

    run = add_command("run", _run_query)
    run.add_argument("query", choices=discover_queries(), metavar="query")
    run.add_argument("folder")
    return parser
