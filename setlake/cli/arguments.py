"""Argument definitions for the CLI commands."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date, datetime, timezone
from pathlib import Path

from setlake.cli import commands
from setlake.query_index import Query, discover_queries
from setlake.star.model import TABLE_KEYS


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="setlake")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command(
        "curate",
        commands.curate_day,
        _add_landing_zone_args,
        _add_lake_args,
        _add_date_arg,
        _add_owner_args,
        _quarantine,
    )
    add_command(
        "full-load",
        commands.full_load,
        _add_landing_zone_args,
        _add_lake_args,
        _add_date_arg,
        _add_owner_args,
        _quarantine,
    )
    add_command(
        "daily-load",
        commands.daily_load,
        _add_landing_zone_args,
        _add_lake_args,
        _add_date_arg,
        _add_owner_args,
        _quarantine,
    )
    add_command(
        "preview",
        commands.preview,
        _add_landing_zone_args,
        _add_lake_args,
        _add_date_arg,
    )
    add_command(
        "backfill",
        commands.backfill,
        _add_landing_zone_args,
        _add_lake_args,
        _add_date_range_args,
        _quarantine,
    )
    add_command(
        "refresh",
        commands.refresh,
        _add_landing_zone_args,
        _add_lake_args,
        _add_date_arg,
        _add_table_and_statement_args,
    )
    add_command("load-all", commands.load_all, _add_landing_args, _add_lake_args)
    add_command("first-stars", commands.first_stars, _add_landing_args, _add_lake_args)
    add_command("evolve", commands.evolve, _add_landing_args, _add_lake_args)
    add_command(
        "erase", commands.erase, _add_lake_args, _add_erasure_args, _add_output_arg
    )
    add_command("apply-prices", commands.apply_prices, _add_lake_args).add_argument(
        "entries", help="Parquet table of price entries"
    )
    add_command("sync-disposals", commands.sync_disposals, _add_lake_args)
    add_command("publish", commands.publish_lake, _add_lake_args, _add_warehouse_args)
    add_command(
        "publish-changes", commands.publish_changes, _add_lake_args, _add_warehouse_args
    ).add_argument("table", choices=TABLE_KEYS)
    add_command(
        "nightly",
        commands.nightly,
        _add_landing_zone_args,
        _add_lake_args,
        _add_date_arg,
        _add_owner_args,
        _quarantine,
        _add_warehouse_args,
    )
    add_command(
        "stream",
        commands.stream,
        _add_landing_zone_args,
        _add_lake_args,
        _add_stream_job_args,
    )
    add_command("tables", commands.tables, _add_lake_args)
    add_command("sql", commands.sql, _add_lake_args, _add_sql_args, _add_output_arg)

    query_subparsers = add_command("query", commands.query).add_subparsers(
        required=True, metavar="name"
    )
    for name, query in discover_queries().items():
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        _add_query_args(
            query_subparsers.add_parser(name, help=summary, description=query.__doc__),
            query,
        )
    return parser


def _today_utc() -> date:
    return datetime.now(timezone.utc).date()


def _add_landing_args(parser: ArgumentParser) -> None:
    parser.add_argument("--landing", required=True, help="folder of the landing files")


def _add_landing_zone_args(parser: ArgumentParser) -> None:
    _add_landing_args(parser)
    parser.add_argument(
        "--sources",
        type=Path,
        help="JSON file that describes further or changed sources",
    )
    parser.add_argument(
        "--only-declared",
        action="store_true",
        help="save the pass that finds undeclared JSON fields",
    )


def _quarantine(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set malformed records aside instead of failing",
    )


def _add_lake_args(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--lake", required=required, help="folder of the stored tables")
    parser.add_argument(
        "--database",
        default="setlake",
        help="catalog database of the lake (default: setlake)",
    )
    parser.add_argument(
        "--format",
        help="file format of a new lake's tables, such as orc (default: parquet)",
    )


def _add_date_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        default=_today_utc(),
        help="yyyy-mm-dd (default: today in UTC)",
    )


def _add_date_range_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--first", type=date.fromisoformat, required=True, help="day of the full load"
    )
    parser.add_argument(
        "--last",
        type=date.fromisoformat,
        default=_today_utc(),
        help="default: today in UTC",
    )


def _add_owner_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--many-owners",
        action="store_true",
        help="the feeds cover many accounts, not one",
    )


def _add_warehouse_args(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--warehouse", required=required, help="JDBC address of the SQL warehouse"
    )
    parser.add_argument(
        "--properties",
        type=Path,
        help="JSON file of JDBC properties, such as credentials",
    )
    parser.add_argument(
        "--schema", default="dbo", help="schema of the published tables (default: dbo)"
    )
    parser.add_argument(
        "--bulk-load",
        type=Path,
        help="JSON file with statement, staging and file_format",
    )
    parser.add_argument(
        "--no-index", action="store_true", help="the warehouse has no indexes"
    )


def _add_stream_job_args(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=commands.STREAM_JOBS)
    parser.add_argument(
        "--every", help="keep running with a batch per interval, such as '5 minutes'"
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="work through a backlog in batches of so many files",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        default=8,
        help="for current_profiles; fixed for a lake (default: 8)",
    )


def _add_table_and_statement_args(parser: ArgumentParser) -> None:
    parser.add_argument("table", help="the cleansed table to create or refill")
    parser.add_argument("text", help="a query in Spark SQL")


def _add_erasure_args(parser: ArgumentParser) -> None:
    parser.add_argument("accounts", help="Parquet table with the column user_id")
    parser.add_argument(
        "columns",
        nargs="+",
        metavar="TABLE.COLUMN",
        help="such as OwnedSets.Profile_ID",
    )


def _add_sql_args(parser: ArgumentParser) -> None:
    parser.add_argument("text", help="a query in Spark SQL")
    parser.add_argument(
        "--into",
        metavar="TABLE",
        help="create this cleansed table from the result, or refill it",
    )


def _add_output_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show the first rows)",
    )


def _add_query_args(parser: ArgumentParser, query: Query) -> None:
    """Add a CLI option for each query parameter that can be parsed from a string."""
    parser.set_defaults(query=query)
    parser.add_argument(
        "--archive", required=True, help="folder of the archive's Parquet tables"
    )
    _add_output_arg(parser)
    for name, parameter in inspect.signature(query).parameters.items():
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "lake":
            _add_lake_args(parser, required=False)
        elif name == "warehouse":
            _add_warehouse_args(parser, required=False)
        elif isinstance(default, tuple):
            default_text = " ".join(map(str, default))
            parser.add_argument(
                option,
                type=date.fromisoformat,
                nargs="+",
                default=default,
                help=f"default: {default_text}",
            )
        elif isinstance(default, (date, int)):
            arg_type = int if isinstance(default, int) else date.fromisoformat
            parser.add_argument(
                option, type=arg_type, default=default, help=f"default: {default}"
            )
