"""Link analysis on Spark: rank edge-list files, load or audit them, or run a ready-made query."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.ingest import ingest_edge_files
from linkloom.jobs.ranking import rank_edge_files
from linkloom.operators.lines import audit_files
from linkloom.operators.pagerank import RankSettings
from linkloom.plans.scratch import intermediates
from linkloom.queries.catalog import all_queries
from linkloom.session import build_session
from linkloom.sources.edge_files import read_lines
from linkloom.sources.published import PublishedTable, publish
from linkloom.validation import require_at_least_one


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and print its output directory.

    Returns 0 on success, 1 if an audit finds invalid files, or 2 for invalid arguments or input.
    """
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("linkloom").setLevel(logging.INFO)
    try:
        with intermediates():
            return args.command(args) or 0
    except ValueError as error:
        print(f"linkloom: {error}", file=sys.stderr)
        return 2


def _run_rank(args: argparse.Namespace) -> None:
    """Rank edge-list text files and write one (id,rank) line per node."""
    settings = RankSettings(
        args.damping, args.max_steps, args.tolerance, args.check_interval
    )
    spark = build_session()
    nodes = _nodes(spark, args)
    rank_edge_files(
        spark, args.input, args.output, args.checkpoint, nodes, settings, args.strict
    )
    _print_location(spark, args.output)


def _run_ingest(args: argparse.Namespace) -> None:
    """Load edge-list text files into a Parquet edge table."""
    spark = build_session()
    nodes = _nodes(spark, args)
    ingest_edge_files(
        spark, args.input, args.output, args.quarantine, nodes, args.strict
    )
    _print_location(spark, args.output)


def _run_audit(args: argparse.Namespace) -> int:
    """Write a report on edge-list text files, and fail if a strict load would."""
    spark = build_session()
    report = publish(
        audit_files(read_lines(spark, args.input), _nodes(spark, args)), args.output
    )
    _print_location(spark, args.output)
    return 0 if report.filter("NOT passes").isEmpty() else 1


def _run_query(args: argparse.Namespace) -> None:
    """Run a ready-made query on a crawl folder and write its result under the output folder."""
    spark = build_session()
    query = all_queries()[args.name]
    options = (
        {"output": args.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    publish(query(spark, args.crawl, **options), f"{args.output}/result")
    _print_location(spark, f"{args.output}/result")


def _list_queries(_args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:24} {inspect.getdoc(query).replace('``', '')}")


def _nodes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.nodes:
        return spark.read.parquet(args.nodes).selectExpr("CAST(id AS BIGINT) AS id")
    require_at_least_one(node_count=args.node_count)
    return spark.range(args.node_count)


def _print_location(spark: SparkSession, path: str) -> None:
    print(*PublishedTable(spark, path).paths(), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    rank = add_command("rank", _run_rank)
    ingest = add_command("ingest", _run_ingest)
    for command in (rank, ingest, add_command("audit", _run_audit)):
        command.add_argument("input", help="a text file, folder or glob")
        command.add_argument("output", help="the folder to publish the result in")
        nodes = command.add_mutually_exclusive_group(required=True)
        nodes.add_argument(
            "--node-count", type=int, help="the nodes are 0 to this number minus 1"
        )
        nodes.add_argument(
            "--nodes", help="a Parquet table with the distinct node ids in 'id'"
        )
    for load_command in (rank, ingest):
        load_command.add_argument(
            "--strict", action="store_true", help="fail on any rejected line"
        )
    ingest.add_argument(
        "--quarantine", required=True, help="the folder for rejected lines"
    )
    rank.add_argument(
        "--checkpoint", required=True, help="a shared folder for the job's state"
    )
    rank.add_argument("--damping", type=float, default=RankSettings.damping)
    rank.add_argument("--max-steps", type=int, default=RankSettings.max_steps)
    rank.add_argument("--tolerance", type=float, default=RankSettings.tolerance)
    rank.add_argument("--check-interval", type=int, default=RankSettings.check_interval)

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("crawl", help="the folder of Parquet tables")
    query.add_argument("output", help="the folder for everything that the query writes")
    add_command("list", _list_queries)
    return parser
