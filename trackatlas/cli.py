"""Command-line interface. Run as ``python -m trackatlas COMMAND ...`` or through spark-submit."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from trackatlas.functions.grid import LEVELS, TOP_LEVEL
from trackatlas.functions.keys import FAMILY, QUALIFIER
from trackatlas.operators.points import points_on_globe
from trackatlas.plans import build, exports, loads, upkeep
from trackatlas.queries import catalogue
from trackatlas.session import get_session
from trackatlas.sources.scratch import OUTPUT_FOLDER_SETTING
from trackatlas.sources.tables import read_with_schema
from trackatlas.sources.text import stream_point_lines
from trackatlas.sources.tile_table import TileTable, tile_quarantine
from trackatlas.streaming.runner import Schedule
from trackatlas.streaming.tiles import line_quarantine, start_tile_updates

_PATH_HELP = {
    "input": "file, folder or glob of lat,lon text",
    "staging": "folder under which the sorted levels are staged",
    "table": "folder of the tile table",
    "store": "Parquet with the layout of tile_store",
    "staged": "Parquet with the layout of tile_staging",
    "feed": "Parquet with the layout of gps_feed",
    "quarantine": "folder for what is rejected",
    "inbox": "folder in which point files arrive",
    "progress": "folder for the stream's checkpoint",
    "output": "folder to write to",
    "data": "folder that holds the input tables",
}


def _run_build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all levels from point files and load them in one commit."""
    paths = args.input, args.staging, args.quarantine
    table = TileTable(spark, args.table)
    build.build_tile_store(table, *paths, args.top_level, args.family, args.qualifier)


def _run_resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a new table level by level, resuming where an earlier run stopped."""
    paths = args.input, args.staging, args.quarantine
    table = TileTable(spark, args.table)
    print(
        "published levels:",
        build.build_level_by_level(table, *paths, args.stop_before_level),
    )


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the current versions of a wide-column store into a tile table."""
    store_df = read_with_schema(spark, args.store, "tile_store")
    table = TileTable(spark, args.table)
    if args.history:
        loads.overwrite_from_store(table, table.history().unionByName(store_df))
    else:
        loads.import_store(store_df, args.table)


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the latest valid staged tile for each key."""
    staged_df = read_with_schema(spark, args.staged, "tile_staging")
    quarantine = tile_quarantine(spark, args.quarantine)
    loads.publish_tiles(TileTable(spark, args.table), staged_df, quarantine)


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge GPS fixes into the map, preserving all existing pixels."""
    points_df = points_on_globe(read_with_schema(spark, args.feed, "gps_feed"))
    print(
        "tiles changed:",
        loads.merge_points(TileTable(spark, args.table), points_df).count(),
    )


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make the coarse levels consistent with level 0."""
    upkeep.repair_pyramid(TileTable(spark, args.table)).groupBy(
        "outcome"
    ).count().show()


def _run_rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back every load since a given time."""
    cutoff = args.cutoff.replace(tzinfo=args.cutoff.tzinfo or UTC)
    upkeep.roll_back_table(TileTable(spark, args.table), cutoff)


def _run_restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace each damaged tile with its latest valid version."""
    table = TileTable(spark, args.table)
    upkeep.restore_damaged_tiles(table, table.history()).groupBy(
        "outcome"
    ).count().show()


def _run_images(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the map as a z/x/y.png tree."""
    print(exports.export_images(TileTable(spark, args.table).read(), args.output))


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream point files into the map as they arrive."""
    start_tile_updates(
        stream_point_lines(spark, args.inbox, args.batch_bytes),
        TileTable(spark, args.table),
        line_quarantine(spark, args.quarantine),
        Schedule(args.progress, args.every),
    ).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a data folder."""
    query = catalogue()[args.name]
    if args.output:
        spark.conf.set(OUTPUT_FOLDER_SETTING, args.output)
        query(spark, args.data).write.parquet(f"{args.output}/result")
    else:
        query(spark, args.data).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "trackatlas", description="GPS points to map tiles."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *paths: str, **options
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **options
        )
        subparser.set_defaults(run=handler)
        for path in paths:
            subparser.add_argument(f"--{path}", required=True, help=_PATH_HELP[path])
        return subparser

    build_parser = add_command("build", _run_build, "input", "staging", "table")
    build_parser.add_argument(
        "--top-level", type=int, choices=LEVELS, default=TOP_LEVEL
    )
    build_parser.add_argument("--family", default=FAMILY)
    build_parser.add_argument("--qualifier", default=QUALIFIER)
    resume_parser = add_command("resume", _run_resume, "input", "staging", "table")
    resume_parser.add_argument("--stop-before-level", type=int, choices=LEVELS)
    for command_parser in (build_parser, resume_parser):
        command_parser.add_argument(
            "--quarantine",
            help="folder for invalid lines; without it, one of them fails the run",
        )
    import_parser = add_command("import", _run_import, "store", "table")
    import_parser.add_argument(
        "--history", action="store_true", help="keep the older versions too"
    )
    add_command("publish", _run_publish, "staged", "table", "quarantine")
    add_command("merge", _run_merge, "feed", "table")
    add_command("repair", _run_repair, "table")
    rollback_parser = add_command("rollback", _run_rollback, "table")
    rollback_parser.add_argument(
        "--cutoff",
        required=True,
        type=datetime.fromisoformat,
        help="ISO time, by default in UTC",
    )
    add_command("restore", _run_restore, "table")
    add_command("images", _run_images, "table", "output")
    watch_parser = add_command(
        "watch", _run_watch, "inbox", "table", "quarantine", "progress"
    )
    watch_parser.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )
    watch_parser.add_argument(
        "--batch-bytes", type=int, help="about how much text one batch may read"
    )

    queries = catalogue()
    query_summaries = (
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in queries.items()
    )
    help_options = {
        "epilog": "\n".join(query_summaries),
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    query_parser = add_command("query", _run_query, "data", **help_options)
    query_parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--output",
        help="folder for the result and all that the query writes; else show some rows",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session, defaulting to one with the recommended settings."""
    args = _build_parser().parse_args(argv)
    args.run(spark or get_session(), args)
