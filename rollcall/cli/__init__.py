"""Command-line interface. A scheduler runs these commands and acts on their exit status."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from rollcall.cli import flow, plans, upkeep, watch
from rollcall.jobs.health import StaleTableError
from rollcall.session import build_session
from rollcall.sources.database import JDBC_DRIVER_SETTING

log = logging.getLogger(__name__)

COMMANDS = (*flow.COMMANDS, *upkeep.COMMANDS, *watch.COMMANDS, plans.plan)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = ArgumentParser(prog="rollcall", description="Sign-up data jobs on Spark.")
    parser.add_argument(
        "--jdbc-driver", metavar="CLASS", help="such as org.postgresql.Driver"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in COMMANDS:
        command.add_to(subparsers)
    subparsers.add_parser("plans", help="List the ready-made plans.")
    args = parser.parse_args(argv)

    if args.command == "plans":
        print(plans.format_plan_list(), end="")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s: %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)
    spark = build_session(f"rollcall {args.command}")
    if args.jdbc_driver:
        spark.conf.set(JDBC_DRIVER_SETTING, args.jdbc_driver)
    try:
        args.run(spark, args)
    except StaleTableError as error:
        log.error("%s", error)
        return 1
    return 0
