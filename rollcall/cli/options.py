"""Helpers for declaring CLI commands and their shared options."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rollcall import schemas
from rollcall.functions.avro import RecordSchema, get_user_schema
from rollcall.sources.registry import USER_SUBJECT, get_latest_schema
from rollcall.streaming.runner import DEFAULT_INTERVAL, Progress

# Maps each flag to its keyword arguments for `ArgumentParser.add_argument`.
Options = dict[str, dict]
Action = Callable[[SparkSession, Namespace], None]

AS_OF_OPTIONS: Options = {
    "--as-of": {"type": datetime.fromisoformat, "help": "the clock; default: now"}
}

LOAD_ID_OPTIONS: Options = {
    "--load-id": {"help": "a name for this run, under which a retry adds no row twice"}
}

SUBJECT_OPTIONS: Options = {
    "--subject": {"default": USER_SUBJECT, "help": "its name in the registry"}
}

SCHEMA_OPTIONS: Options = SUBJECT_OPTIONS | {
    "--registry": {
        "help": "a Parquet table of schema versions, of which the newest is used"
    },
    "--schema-file": {
        "type": Path,
        "help": "else an Avro schema; default: the built-in layout",
    },
    "--schema-id": {
        "type": int,
        "help": "the id to frame messages with, without a registry",
    },
}

STREAM_OPTIONS: Options = {
    "--progress": {"required": True, "help": "a shared folder for saved progress"},
    "--interval": {
        "type": float,
        "default": DEFAULT_INTERVAL.seconds,
        "help": "seconds per batch",
    },
    "--catch-up": {"action": "store_true", "help": "stop when the input ends"},
}


@dataclass(frozen=True)
class Command:
    """A subcommand's options and its handler, which takes the session and parsed arguments."""

    run: Action
    options: Options

    def add_to(self, subparsers) -> None:
        name = self.run.__name__.replace("_", "-")
        summary = self.run.__doc__
        parser = subparsers.add_parser(name, help=summary, description=summary)
        for flag, settings in self.options.items():
            parser.add_argument(flag, **settings)
        parser.set_defaults(run=self.run)


def command(options: Options) -> Callable[[Action], Command]:
    """Turn a function into a command of the same name, using its docstring as the help text."""
    return lambda handler: Command(handler, options)


def build_location_options(*names: str) -> Options:
    return {f"--{name}": {"required": True, "metavar": "LOCATION"} for name in names}


def read_registry(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.REGISTRY_SCHEMA).parquet(args.registry)


def resolve_schema(spark: SparkSession, args: Namespace) -> RecordSchema:
    """Return the schema selected by the `SCHEMA_OPTIONS` flags."""
    if args.registry:
        return get_latest_schema(read_registry(spark, args), args.subject)
    if args.schema_file:
        return RecordSchema.parse(
            args.schema_file.read_text(encoding="utf-8"), args.schema_id
        )
    return get_user_schema(args.schema_id)


def build_checkpoint_config(args: Namespace) -> Progress:
    return Progress(
        args.progress, None if args.catch_up else timedelta(seconds=args.interval)
    )
