"""Commands that list and run the built-in plans."""

import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from rollcall.cli.options import command, build_location_options
from rollcall.plans.catalog import all_plans
from rollcall.sources.files import write_new_folder

log = logging.getLogger(__name__)

_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat, int: int}
_OPTIONS = {
    "name": {"choices": sorted(all_plans()), "metavar": "NAME"},
    "--output": {"help": "a new folder for the result; default: show a few rows"},
    "--set": {
        "action": "append",
        "metavar": "PARAMETER=VALUE",
        "help": "change a date, time or number of the plan, as in run_date=2025-03-01",
    },
}


def format_plan_list() -> str:
    return "".join(
        f"{name:30}{entry.summary}\n" for name, entry in sorted(all_plans().items())
    )


@command(build_location_options("data") | _OPTIONS)
def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in plan on a data directory."""
    plan_fn = all_plans()[args.name].run
    result = plan_fn(spark, args.data, **_parse_plan_arguments(plan_fn, args.set or []))
    if args.output:
        log.info(
            "Wrote %d rows to %s", write_new_folder(result, args.output), args.output
        )
    else:
        result.show()


def _parse_plan_arguments(
    plan_fn: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    parameters = inspect.signature(plan_fn).parameters.values()
    parsers = {
        p.name: _PARSERS[p.annotation] for p in parameters if p.annotation in _PARSERS
    }
    arguments = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parsers:
            raise ValueError(
                f"{plan_fn.__name__} has no setting {name!r}, only {list(parsers)}"
            )
        arguments[name] = parsers[name](raw_value)
    return arguments
