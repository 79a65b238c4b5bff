"""Command-line interface with one subcommand per job. Paths may be on any file system that Spark can access."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs import (
    audit,
    flow,
    gold,
    long_answers,
    merge,
    publish,
    release,
    repair,
    share_tables,
    silver,
    star,
    validate,
)
from tallylake.jobs import queries as job_queries
from tallylake.plans import queries as plan_queries
from tallylake.questionnaire import EDITION_NAMES, get_editions_by_name
from tallylake.session import get_session
from tallylake.sources import catalog, lake
from tallylake.sources.csv_folder import read_csv_folder
from tallylake.sources.deliveries import get_first_parts
from tallylake.sources.storage import validate_no_path_overlap
from tallylake.sources.tables import SCHEMAS
from tallylake.streaming import queries as stream_queries
from tallylake.streaming.inbox import start_csv_ingestion
from tallylake.streaming.queries import STREAMS

QUERIES = {
    name: query
    for module in (plan_queries, job_queries, stream_queries)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

_PATH_HELP = {
    "bronze": "folder of CSV files, or a table of deliveries whose name ends in .parquet",
    "silver": "folder of the per-edition tables",
    "gold": "folder of the unified table",
    "reports": "folder of the report tables",
    "lake": "folder that holds silver, gold and reports",
    "submissions": "table of submissions",
    "anonymous": "side table for submissions without id",
    "ragged": "side table for short and long records",
    "data": "folder of the input tables",
    "codebook": "table of the listed options",
    "source": "table to read as a stream; for csv-to-gold, like --bronze",
    "kept": "the folder that the stream writes",
    "checkpoint": "folder in which the stream keeps its progress and state",
    "output": "folder to write",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    args.run(spark or get_session(), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallylake",
        description="Load, maintain and analyse a yearly questionnaire.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        *paths: str,
        editions: bool = False,
        result: bool = False,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path in paths:
            subparser.add_argument(f"--{path}", required=True, help=_PATH_HELP[path])
        if editions:
            subparser.add_argument(
                "--editions", nargs="+", choices=EDITION_NAMES, default=EDITION_NAMES
            )
        if result:
            subparser.add_argument(
                "--output",
                help="new folder to write the result to, instead of showing its first rows",
            )
        return subparser

    flow_parser = add_command("flow", _flow, "lake", editions=True)
    flow_parser.add_argument("--bronze", help=_PATH_HELP["bronze"])
    flow_parser.add_argument(
        "--stages", nargs="+", choices=flow.STAGES, default=flow.STAGES
    )
    for load_parser in (
        flow_parser,
        add_command("silver", _silver, "bronze", "silver", editions=True),
    ):
        load_parser.add_argument(
            "--resume",
            action="store_true",
            help="keep editions already loaded from the same files",
        )
        load_parser.add_argument(
            "--infer-types",
            action="store_true",
            help="store numbers and times as such, not as text",
        )
        load_parser.add_argument(
            "--traced",
            action="store_true",
            help="keep each row's file name and record number",
        )
        load_parser.add_argument(
            "--max-columns",
            type=int,
            default=silver.MAX_COLUMNS,
            help="most columns of an edition",
        )
    add_command("gold", _gold, "silver", "gold", editions=True)
    add_command("reports", _reports, "gold", "reports")
    matrix_parser = add_command("matrix", _matrix, "reports", result=True)
    matrix_parser.add_argument("name", choices=share_tables.SHARE_REPORTS)
    matrix_parser.add_argument(
        "--levels", nargs="+", help="the answers to show as columns, instead of all"
    )
    add_command("matrices", _matrices, "gold", "output")
    add_command("release", _release, "gold", "output").add_argument(
        "--min-rows", type=int, default=release.MIN_GROUP_SIZE
    )
    add_command("star", _star, "gold", "output")
    add_command("reload", _reload, "silver", "gold").add_argument(
        "--edition", required=True, choices=EDITION_NAMES
    )
    add_command("merge", _merge, "submissions", "gold", "anonymous")
    add_command("validate", _validate, "gold", "output")
    add_command("repair", _repair, "gold", "codebook", "output")
    add_command("audit", _audit, "bronze", "ragged", result=True)
    add_command("long", _long, "silver", "output", editions=True)
    add_command("register", _register, "gold", result=True).add_argument(
        "--table", required=True
    )
    add_command("sql", _sql, "gold", result=True).add_argument("statement")
    query_parser = add_command("query", _query, "data", result=True)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="%(choices)s"
    )
    stream_parser = add_command("stream", _stream, "source", "output", "checkpoint")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help='keep running and poll at this interval, such as "1 minute"'
    )
    stream_parser.add_argument(
        "--buckets",
        type=int,
        help="partitions by id, for current-responses and ai-shares",
    )
    add_command("snapshot", _snapshot, "kept", result=True).add_argument(
        "name", choices=STREAMS
    )
    return parser


def _flow(spark: SparkSession, args: Namespace) -> None:
    """Run all or selected pipeline stages, from CSV files to reports."""
    files = (
        _read_bronze(spark, args.bronze)
        if args.bronze and "silver" in args.stages
        else None
    )
    lake_paths = flow.Lake.under(args.lake)
    editions = get_editions_by_name(args.editions)
    flow.run_pipeline(
        spark, files, lake_paths, args.stages, editions, **_get_load_options(args)
    )


def _silver(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files into one table per edition."""
    files = _read_bronze(spark, args.bronze)
    editions = get_editions_by_name(args.editions)
    silver.load_silver(files, args.silver, editions, **_get_load_options(args))


def _gold(spark: SparkSession, args: Namespace) -> None:
    """Union the per-edition tables into the gold table."""
    gold.build_gold(spark, args.silver, args.gold, get_editions_by_name(args.editions))


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Publish the twelve standard reports."""
    publish.publish_reports(spark, args.gold, args.reports)


def _matrix(spark: SparkSession, args: Namespace) -> None:
    """Show or write a published share report with one column per answer."""
    matrix = share_tables.pivot_shares(
        spark.read.parquet(f"{args.reports}/{args.name}"), args.levels
    )
    if not args.output:
        group_col, *answer_cols = (
            field.metadata.get("answer", field.name) for field in matrix.schema
        )
        matrix = matrix.orderBy(group_col).toDF(group_col, *answer_cols)
    _write_or_show(matrix, args.output)


def _matrices(spark: SparkSession, args: Namespace) -> None:
    """Publish all seven share reports with one column per answer."""
    share_tables.publish_share_tables(spark, args.gold, args.output)


def _release(spark: SparkSession, args: Namespace) -> None:
    """Write an anonymized copy of the gold table for sharing."""
    release.write_release(spark, args.gold, args.output, args.min_rows)


def _star(spark: SparkSession, args: Namespace) -> None:
    """Build a star schema of fact, dimension and bridge tables from the gold table."""
    star.build_star(spark, args.gold, args.output)


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Replace or add one edition of the gold table."""
    gold.reload_edition(
        spark, args.silver, args.gold, *get_editions_by_name([args.edition])
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Apply late answers, corrections and withdrawals to the gold table."""
    submissions = spark.read.schema(SCHEMAS["submissions"]).parquet(args.submissions)
    merge.merge_submissions(submissions, args.gold, args.anonymous)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Split the gold table into accepted and quarantined rows."""
    validate.validate_gold(spark, args.gold, args.output)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the gold table with answers standardized to the codebook's spelling."""
    validate_no_path_overlap(spark, args.output, args.gold, args.codebook)
    codebook = spark.read.schema(SCHEMAS["answer_options"]).parquet(args.codebook)
    repair.repair_gold(lake.read_gold(spark, args.gold), codebook, args.output)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Check CSV files for ragged records and duplicate deliveries."""
    validate_no_path_overlap(spark, args.ragged, args.bronze)
    files = _read_bronze(spark, args.bronze)
    file_names = get_first_parts(files).select("file_id", "file_name")
    _write_or_show(
        file_names.join(audit.audit_files(files, args.ragged), "file_id"), args.output
    )


def _long(spark: SparkSession, args: Namespace) -> None:
    """Unpivot the silver tables into one long-format table."""
    validate_no_path_overlap(spark, args.output, args.silver)
    long_answers.write_answers_long(
        lake.read_silver(spark, args.silver, get_editions_by_name(args.editions)),
        args.output,
    )


def _register(spark: SparkSession, args: Namespace) -> None:
    """Register the gold table in the catalog and summarize its editions."""
    catalog.register_table(spark, args.gold, args.table)
    _write_or_show(gold.summarize_table(spark, args.table), args.output)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement with the gold table registered as a view named gold."""
    catalog.register_view(spark, args.gold)
    _write_or_show(spark.sql(args.statement), args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the named queries over a folder of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.output)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a streaming query, by default until all available data is processed."""
    stream = STREAMS[args.name]
    options = {"buckets": args.buckets} if args.buckets else {}
    if not options.keys() <= inspect.signature(stream.start).parameters.keys():
        raise ValueError(f"the stream {args.name} has no buckets")
    if stream.source == "export_files" and not _is_parquet_path(args.source):
        query = start_csv_ingestion(
            spark, args.source, args.output, args.checkpoint, args.every
        )
    else:
        query = stream.start(
            stream.feed(spark, args.source),
            args.output,
            args.checkpoint,
            args.every,
            **options,
        )
    query.awaitTermination()


def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Show or export a snapshot of a stream's output table."""
    _write_or_show(STREAMS[args.name].read(spark, args.kept), args.output)


def _get_load_options(args: Namespace) -> dict[str, bool | int]:
    return {
        name: getattr(args, name)
        for name in ("infer_types", "traced", "resume", "max_columns")
    }


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_bronze(spark: SparkSession, path: str) -> DataFrame:
    if _is_parquet_path(path):
        return spark.read.schema(SCHEMAS["export_files"]).parquet(path)
    return read_csv_folder(spark, path)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(50, truncate=80)
