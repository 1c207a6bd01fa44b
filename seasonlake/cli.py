"""Command-line interface: ``python -m seasonlake <command> <lake> ...``."""

import argparse
import datetime
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from seasonlake.functions.matches import in_season
from seasonlake.jobs import compact, export, fetch, load, migrate, summarise
from seasonlake.operators.dashboard import parse_dashboard_spec
from seasonlake.plans import adhoc
from seasonlake.registry import discover_queries
from seasonlake.schemas import FEEDS, MATCHES, STORED_TABLES
from seasonlake.session import build_session
from seasonlake.sources import catalog
from seasonlake.sources.http_client import HttpClient
from seasonlake.sources.lake import Lake, LayoutError
from seasonlake.sources.service import LiveService
from seasonlake.streaming.follow import JOB_NAMES, build_follow_job

# Read the API key from the environment to keep it out of process lists and shell history.
API_KEY_ENV_VAR = "SEASONLAKE_API_KEY"

# These errors exit with a message instead of a traceback.
_USER_ERRORS = (
    load.IncompleteFeedError,
    LayoutError,
    AnalysisException,
    FileNotFoundError,
    ValueError,
)

Command = Callable[[Lake, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("seasonlake").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        result_df = args.command(Lake(spark, args.lake), args)
        if result_df is not None:
            _write_or_show(result_df, args)
    except _USER_ERRORS as error:
        sys.exit(f"seasonlake: {error}")


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.save(args.output, args.format, header=True)
    else:
        df.show(args.rows, truncate=60)


def _import(lake: Lake, args: argparse.Namespace) -> None:
    """Create a lake from the tables and feeds of another lake or of a single-file export."""
    lake.import_from(
        Lake(lake.spark, args.source),
        [*STORED_TABLES, *(feed.landing for feed in FEEDS)],
    )


def _fetch(lake: Lake, args: argparse.Namespace) -> None:
    """Fetch API responses for the given seasons, the team listing, or both into the landing tables."""
    if not args.seasons and not args.teams:
        raise ValueError("Nothing to fetch: give --seasons, --teams or both.")
    service = LiveService(
        HttpClient(args.url, os.environ.get(API_KEY_ENV_VAR), args.key_header)
    )
    if args.seasons:
        fetch.fetch_seasons(lake, service, args.seasons, max_parallel=args.parallel)
    if args.teams:
        fetch.fetch_teams(lake, service, max_parallel=args.parallel)


def _compact(lake: Lake, args: argparse.Namespace) -> None:
    """Compact the feeds into a new landing folder, dropping superseded responses."""
    compact.compact_responses(lake, Lake(lake.spark, args.target))


def _backfill(lake: Lake, args: argparse.Namespace) -> None:
    """Reload an inclusive range of seasons from the landed responses."""
    load.backfill(lake, args.first, args.last, **_get_load_options(lake, args))


def _refresh(lake: Lake, args: argparse.Namespace) -> None:
    """Reload the current season from the landed responses."""
    load.refresh(lake, args.season, **_get_load_options(lake, args))


def _teams(lake: Lake, args: argparse.Namespace) -> None:
    """Replace the teams table with the landed listing."""
    load.load_teams(lake, **_get_load_options(lake, args))


def _split_breakdowns(lake: Lake, args: argparse.Namespace) -> None:
    """Move the score breakdowns out of a legacy wide matches table."""
    migrate.split_breakdowns(lake)


def _consolidate(lake: Lake, args: argparse.Namespace) -> None:
    """Merge legacy per-season event and match files into the lake."""
    migrate.consolidate(lake, args.source)


def _export(lake: Lake, args: argparse.Namespace) -> None:
    """Export the tables as unpartitioned, sorted Parquet and, optionally, the score breakdowns as typed tables."""
    tables = [table for table in STORED_TABLES if lake.has(table)]
    export.export_sorted(lake, Lake(lake.spark, args.target), tables)
    if args.sides:
        export.export_alliance_tables(lake, args.target)


def _count_teams(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Update the stored per-season team sketches and use them to estimate active team counts."""
    summarise.refresh_team_sketches(
        lake, lake.read(MATCHES).filter(in_season(args.season))
    )
    return summarise.count_active_teams(lake)


def _catalog(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Publish the tables as documented catalog views and list their columns."""
    return adhoc.publish_catalog(lake.spark, lake.root, database=args.database)


def _query(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Run a named query."""
    query = discover_queries()[args.name]
    query_kwargs = dict(args.set)
    allowed_kwargs = query.__kwdefaults__ or {}
    if not query_kwargs.keys() <= allowed_kwargs.keys():
        raise ValueError(
            f"The arguments of {args.name} are: {', '.join(allowed_kwargs) or 'none'}."
        )
    return query(lake.spark, lake.root, **query_kwargs)


def _sql(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Run one or more ad hoc SQL statements against lake_matches, lake_events and the other tables."""
    return adhoc.sql_script(
        lake.spark, lake.root, script=args.statement, parameters=dict(args.set)
    )


def _chart(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Compute the data for a dashboard spec from an ad hoc SQL query, exposed as chart_rows."""
    return adhoc.chart_spec_queries(
        lake.spark,
        lake.root,
        statement=args.statement,
        description=parse_dashboard_spec(args.description.read_text(), dict(args.set)),
        parameters=dict(args.set),
        choices=dict(args.choose),
    )


def _stream(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job over the lake's files, resuming from its last checkpoint."""
    job = build_follow_job(lake, args.job, args.folder)
    if args.every:
        job.start(processingTime=f"{args.every} seconds").awaitTermination()
    else:
        job.catch_up()
    return job.result()


def _get_load_options(lake: Lake, args: argparse.Namespace) -> dict[str, Any]:
    return {
        "landing": Lake(lake.spark, args.landing or lake.root),
        "strict": args.strict,
    }


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_key_json_value(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, value = _parse_key_value(text)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _format_query_list() -> str:
    summaries = (
        f"  {name}\n      {inspect.getdoc(query).splitlines()[0]}"
        for name, query in discover_queries().items()
    )
    return "queries:\n" + "\n".join(summaries)


def _build_parser() -> argparse.ArgumentParser:
    load_parser = argparse.ArgumentParser(add_help=False)
    load_parser.add_argument(
        "--landing", help="where the feeds are, if not in the lake"
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="write nothing if a request or record has failed",
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to print (default: %(default)s)",
    )
    output_parser.add_argument(
        "--output", help="write all rows to this new folder instead"
    )
    output_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "json", "csv"]
    )

    key_value_opts = {
        "type": _parse_key_json_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    params_parser = argparse.ArgumentParser(add_help=False)
    params_parser.add_argument(
        "--set",
        help="an argument or SQL parameter, as JSON or plain text",
        **key_value_opts,
    )

    parser = argparse.ArgumentParser(
        prog="seasonlake", description="Load and analyse competition results."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default, the configured one"
    )
    parser.add_argument(
        "--conf", help="a Spark setting", **{**key_value_opts, "type": _parse_key_value}
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        sub.add_argument("lake", help="the lake's root folder or URI")
        sub.set_defaults(command=command)
        return sub

    add_command("import", _import).add_argument(
        "source", help="the root folder to copy from"
    )

    sub = add_command("fetch", _fetch)
    sub.add_argument(
        "--url",
        required=True,
        help=f"the API's base URL; its key is taken from {API_KEY_ENV_VAR}",
    )
    sub.add_argument(
        "--key-header",
        default=HttpClient.key_header,
        help="the header that carries the key",
    )
    sub.add_argument("--seasons", type=int, nargs="+")
    sub.add_argument("--teams", action="store_true")
    sub.add_argument(
        "--parallel",
        type=int,
        default=fetch.DEFAULT_MAX_PARALLEL,
        help="most calls at a time",
    )

    add_command("compact", _compact).add_argument(
        "target", help="the new root folder of the feeds"
    )

    sub = add_command("backfill", _backfill, load_parser)
    sub.add_argument("--first", type=int, required=True)
    sub.add_argument("--last", type=int, required=True)

    sub = add_command("refresh", _refresh, load_parser)
    sub.add_argument(
        "--season",
        type=int,
        default=datetime.date.today().year,
        help="default: this year",
    )

    add_command("teams", _teams, load_parser)
    add_command("split-breakdowns", _split_breakdowns)
    add_command("consolidate", _consolidate).add_argument(
        "source", help="holds events/year=Y and matches/year=Y"
    )
    add_command("count-teams", _count_teams, output_parser).add_argument(
        "--season", type=int, help="the only one to rescan"
    )
    add_command("catalog", _catalog, output_parser).add_argument(
        "--database", default=catalog.DEFAULT_DATABASE
    )

    sub = add_command("export", _export)
    sub.add_argument(
        "target", help="the root folder to write to; earlier exports there are replaced"
    )
    sub.add_argument(
        "--sides",
        action="store_true",
        help="also write one table of scoring fields per season",
    )

    sub = add_command("query", _query, params_parser, output_parser)
    sub.add_argument("name", choices=discover_queries(), metavar="name")
    sub.epilog, sub.formatter_class = (
        _format_query_list(),
        argparse.RawDescriptionHelpFormatter,
    )

    add_command("sql", _sql, params_parser, output_parser).add_argument("statement")

    sub = add_command("chart", _chart, params_parser, output_parser)
    sub.add_argument("statement")
    sub.add_argument("description", type=Path, help="a JSON or YAML file")
    sub.add_argument(
        "--choose", help="a selection on a column that has a control", **key_value_opts
    )

    sub = add_command("stream", _stream, output_parser)
    sub.add_argument("job", choices=JOB_NAMES)
    sub.add_argument(
        "folder", help="shared storage for the job's progress, state and results"
    )
    sub.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; by default, catch up and stop",
    )
    return parser
