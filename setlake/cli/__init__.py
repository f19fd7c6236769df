"""Command-line interface: ``python -m setlake <command> ...``."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from setlake.cli.arguments import build_parser
from setlake.errors import SetlakeError
from setlake.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On ``SetlakeError``, print the message without a traceback and return exit code 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("setlake").setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except SetlakeError as error:
        print(f"setlake: {error}", file=sys.stderr)
        return 1
    return 0
