"""Command-line entry point: ``python -m setlake.llm <query> --tables <folder> --output <folder>``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from setlake.llm import queries
from setlake.session import build_session

QUERIES = (
    queries.token_counts,
    queries.bpe_round_trip,
    queries.exact_copies,
    queries.simhash_near_copies,
    queries.deduplicated_lines,
    queries.embedding_near_copies,
    queries.quality_sample,
    queries.personal_data,
    queries.source_mix,
    queries.archive_derivatives,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m setlake.llm")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.add_argument("--tables", required=True, help="folder of the input")
        command.add_argument(
            "--output", required=True, help="new folder for the result as Parquet"
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
