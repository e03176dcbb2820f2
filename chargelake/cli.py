"""Command-line interface. See ``python -m chargelake --help``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from chargelake.changes.current import (
    changes_to_states,
    listings_to_states,
    get_point_table,
)
from chargelake.config import LakeConfig, load_config, today
from chargelake.deliveries.loading import FileLoader
from chargelake.errors import LakeError
from chargelake.exports.star import StarSchema
from chargelake.exports.station_map import export_map
from chargelake.plans.feed import run_feed
from chargelake.plans.maintenance import repair_day_first_dates, rewrite_by_month
from chargelake.plans.run import LAYERS, run_layers
from chargelake.plans.silver import reopen_silver
from chargelake.plans.status import output_status
from chargelake.queries import get_all_queries
from chargelake.register.merge import load_listings
from chargelake.register.schemas import CHANGES, COMMUNES, DELIVERIES, NATIONAL, PARIS
from chargelake.session import build_session
from chargelake.sources.storage import qualify_path
from chargelake.sources.tables import load_table, stream_table
from chargelake.streaming import landing, live_tables
from chargelake.streaming.target import StreamTarget

Parser = argparse.ArgumentParser
Options = argparse.Namespace

# Maps each streaming job name to its start function and source tables.
STREAMS = {
    "files": (landing.ingest_files, [DELIVERIES]),
    "changes": (landing.land_changes, [CHANGES]),
    "silver": (landing.merge_streams, [NATIONAL, PARIS]),
    "ranking": (live_tables.keep_city_ranking, [NATIONAL, PARIS]),
    "points": (live_tables.keep_current_points, [CHANGES]),
    "audit": (live_tables.keep_hourly_date_audit, [CHANGES]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chargelake").setLevel(logging.INFO)
    try:
        options.handler(options)
    except LakeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> Parser:
    config_parser = Parser(add_help=False)
    config_parser.add_argument("--config", required=True, help="the lake's TOML file")
    run_date_parser = Parser(add_help=False)
    run_date_parser.add_argument(
        "--run-date", type=date.fromisoformat, help="the day for undated rows"
    )
    data_parser = Parser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="the folder of <table>.parquet inputs"
    )

    parser = Parser(prog="chargelake")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[Options], None], help_text: str, *parents: Parser
    ) -> Parser:
        command = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        command.set_defaults(handler=handler)
        return command

    add_command(
        "feed",
        _feed,
        "load the national file into the database",
        config_parser,
        run_date_parser,
    )
    run = add_command(
        "run",
        _run,
        "run bronze, silver and gold in order",
        config_parser,
        run_date_parser,
    )
    run.add_argument(
        "--resume", action="store_true", help="skip the layers already complete"
    )
    for layer in LAYERS:
        add_command(
            layer,
            _run_one_layer,
            f"run the {layer} layer alone",
            config_parser,
            run_date_parser,
        )
    add_command(
        "status",
        _status,
        "show the outputs that are up to date for the run date",
        config_parser,
        run_date_parser,
    )
    add_command(
        "reopen",
        _reopen,
        "put the silver folder back into the catalog",
        config_parser,
        run_date_parser,
    )

    repair = add_command(
        "repair", _repair, "move day-first dates out of a folder's null partition"
    )
    repair.add_argument("folder")
    compact = add_command(
        "compact", _compact, "copy a folder of day partitions to a new one of months"
    )
    compact.add_argument("source")
    compact.add_argument("target")

    load = add_command(
        "load-files",
        _run_load_files,
        "land the delivered files not loaded before",
        data_parser,
    )
    load.add_argument(
        "--output", required=True, help="the folder of records and their ledger"
    )
    upsert = add_command(
        "upsert", _upsert, "merge changes into the table of current points", data_parser
    )
    upsert.add_argument(
        "--output", required=True, help="the table; begun from the national rows"
    )

    star = add_command(
        "star",
        _publish_star_schema,
        "publish the listings as a star schema for reporting tools",
        data_parser,
    )
    star.add_argument(
        "--output", required=True, help="the folder for the tables' files"
    )
    star.add_argument(
        "--namespace", default="default", help="the tables' catalog database"
    )
    station_map = add_command(
        "map",
        _export_map,
        "export the stations as GeoJSON, one feature per line",
        data_parser,
    )
    station_map.add_argument("--output", required=True, help="the folder to replace")

    stream = add_command(
        "stream",
        _stream,
        "start or resume a streaming job",
        data_parser,
        run_date_parser,
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--output", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and end"
    )

    query = add_command("query", _query, "run a ready-made query", data_parser)
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument(
        "--output", help="a new Parquet folder; without it, show the first rows"
    )
    add_command("list", _list_queries, "list the ready-made queries")
    return parser


def _create_session(options: Options) -> SparkSession:
    return build_session(f"chargelake {options.command}")


def _init_session_and_config(options: Options) -> tuple[SparkSession, LakeConfig]:
    config = load_config(options.config)
    config = replace(config, run_date=options.run_date or config.run_date)
    return build_session(f"chargelake {options.command}", config.spark), config


def _feed(options: Options) -> None:
    run_feed(*_init_session_and_config(options))


def _run(options: Options) -> None:
    run_layers(*_init_session_and_config(options), resume=options.resume)


def _run_one_layer(options: Options) -> None:
    run_layers(
        *_init_session_and_config(options), {options.command: LAYERS[options.command]}
    )


def _status(options: Options) -> None:
    output_status(*_init_session_and_config(options)).show(truncate=False)


def _reopen(options: Options) -> None:
    reopen_silver(*_init_session_and_config(options))


def _repair(options: Options) -> None:
    repair_day_first_dates(_create_session(options), options.folder)


def _compact(options: Options) -> None:
    rewrite_by_month(_create_session(options), options.source, options.target)


def _run_load_files(options: Options) -> None:
    spark = _create_session(options)
    FileLoader(spark, options.output).load(load_table(spark, options.data, DELIVERIES))


def _upsert(options: Options) -> None:
    spark = _create_session(options)
    point_table = get_point_table(spark, options.output)
    if point_table.version() is None:
        point_table.merge(listings_to_states(load_table(spark, options.data, NATIONAL)))
    point_table.merge(changes_to_states(load_table(spark, options.data, CHANGES)))


def _publish_star_schema(options: Options) -> None:
    spark = _create_session(options)
    star_schema = StarSchema(
        spark, qualify_path(spark, options.output), options.namespace
    )
    star_schema.publish(
        load_listings(spark, options.data), load_table(spark, options.data, COMMUNES)
    )


def _export_map(options: Options) -> None:
    export_map(load_listings(_create_session(options), options.data), options.output)


def _stream(options: Options) -> None:
    spark, (start_stream, tables) = _create_session(options), STREAMS[options.job]
    if start_stream is landing.ingest_files:
        start_stream = partial(start_stream, run_date=options.run_date or today())
    sources = [stream_table(spark, options.data, table) for table in tables]
    target = StreamTarget(options.output, options.checkpoint, options.interval)
    start_stream(*sources, target).query.awaitTermination()


def _query(options: Options) -> None:
    result = get_all_queries()[options.name](_create_session(options), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _list_queries(_: Options) -> None:
    for name, query in get_all_queries().items():
        print(f"{name}: {query.__doc__}")
