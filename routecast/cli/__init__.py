"""Load, train on, score and count flight on-time data with Spark."""

import argparse
import logging
import signal
import sys
from collections.abc import Sequence

from routecast.cli.commands import COMMANDS
from routecast.cli.options import OPTIONS
from routecast.plans.catalog import get_named_queries, get_query_description
from routecast.session import build_session
from routecast.sources.model_registry import NoModelError


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in get_named_queries().items():
            print(f"{name:30}{get_query_description(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("routecast").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    # Let Ctrl-C kill the process without cleanup. PySpark's SIGINT handler fails if a call is in progress.
    previous_handler = signal.signal(signal.SIGINT, signal.SIG_DFL)
    try:
        return args.command(spark, args) or 0
    except NoModelError as error:
        print(f"routecast: {error}", file=sys.stderr)
        return 1
    finally:
        signal.signal(signal.SIGINT, previous_handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="routecast", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; default: that of spark-submit, or local"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.add_parser("list-queries", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value
