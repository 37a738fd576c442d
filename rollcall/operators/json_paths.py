"""Profile the paths and types in JSON bodies to detect schema drift in a source."""

import json
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    exists,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    transform,
    when,
)

from rollcall.functions.columns import build_struct, evaluate_once
from rollcall.functions.documents import Json, parse_json
from rollcall.functions.oversized import OVERSIZED_KEY
from rollcall.functions.times import utc_day
from rollcall.sources.scratch import materialize

# Nesting depth traversed with column expressions. Deeper bodies fall back to Python.
_MAX_DEPTH = 8

_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[][{}]|[\w.+-]++')
_SCALAR_TYPES = {'"': "string", "t": "boolean", "f": "boolean", "n": "null"}
_SUMMARY_COLUMNS = ("outline_no", "responses", "first_day", "last_day")
_PATH_BATCH_SIZE = 256


def profile_json_paths(responses: DataFrame) -> DataFrame:
    """Return counts and first and last seen dates for each path and type in JSON object bodies.

    Bodies are reduced to their structure before the shuffle, as there are few distinct structures.
    """
    day = utc_day("fetched_at")
    structures = (
        _with_json_structure(responses.select("fetched_at", "body"))
        .groupBy("outline", "unread")
        .agg(
            count("*").alias("responses"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
        .withColumn("outline_no", monotonically_increasing_id())
    )
    structures = materialize(structures, "outlines")
    paths = structures.select(*_SUMMARY_COLUMNS, inline("outline"))
    if not (
        fallback_bodies := structures.select(*_SUMMARY_COLUMNS, "unread").dropna(
            subset="unread"
        )
    ).isEmpty():
        paths = paths.union(
            fallback_bodies.mapInArrow(_extract_body_paths, paths.schema)
        )

    counts_by_structure = paths.groupBy(
        "json_path", "json_type", *_SUMMARY_COLUMNS
    ).count()
    return counts_by_structure.groupBy("json_path", "json_type").agg(
        F.sum("responses").alias("responses"),
        F.sum(col("responses") * col("count")).alias("occurrences"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def _with_json_structure(responses: DataFrame) -> DataFrame:
    """Filter to JSON objects and add their paths and types as `outline`.

    Rows that need the Python fallback get their raw body in `unread` instead.
    """

    def get_members(parent: Json, prefix: Column) -> Column:
        return transform(
            parent.entries(),
            lambda entry: build_struct(
                path=concat(prefix, entry["key"]), value=entry["value"]
            ),
        )

    def get_children(node: Column) -> Column:
        parent, path = Json(node["value"]), node["path"]
        elements = transform(
            parent.elements(),
            lambda value: build_struct(path=concat(path, lit("[]")), value=value),
        )
        return coalesce(elements, get_members(parent, concat(path, lit("."))), array())

    def describe_node(node: Column) -> Column:
        return build_struct(
            json_path=node["path"], json_type=Json(node["value"]).type_name()
        )

    df, root = parse_json(responses, col("body"))
    levels = [f"level_{depth}" for depth in range(_MAX_DEPTH)]
    df = df.filter(root.is_object()).withColumn(levels[0], get_members(root, lit("")))
    for parent_level, child_level in zip(levels, levels[1:]):
        df = df.withColumn(child_level, flatten(transform(parent_level, get_children)))
    df = df.withColumn(
        "outline", evaluate_once(transform(concat(*levels), describe_node))
    )

    has_oversized_key = exists(
        "outline", lambda value: value["json_path"].endswith(OVERSIZED_KEY)
    )
    needs_fallback = (size(levels[-1]) > 0) | has_oversized_key
    return df.withColumns(
        {
            "outline": when(~needs_fallback, col("outline")),
            "unread": when(needs_fallback, col("body")),
        }
    )


def _extract_body_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, body in enumerate(batch["unread"].to_pylist()):
            paths_and_types = _iter_paths_and_types(_parse_type_tree(body))
            while chunk := list(islice(paths_and_types, _PATH_BATCH_SIZE)):
                summary = batch.select(_SUMMARY_COLUMNS).take([row_index] * len(chunk))
                columns = [*summary.columns, *map(pa.array, zip(*chunk))]
                yield pa.record_batch(
                    columns, [*_SUMMARY_COLUMNS, "json_path", "json_type"]
                )


def _parse_type_tree(body: str) -> dict:
    """Parse a body known to be valid JSON, replacing its scalars with their type names.

    Uses an explicit stack because `json.loads` would recurse on deeply nested input.
    """
    stack, key = [[]], None
    for token in _TOKEN.findall(body):
        parent = stack[-1]
        if token in ("]", "}"):
            stack.pop()
        elif isinstance(parent, dict) and key is None:
            key = json.loads(token).encode(errors="replace").decode()
        else:
            value = {"{": {}, "[": []}.get(token, _SCALAR_TYPES.get(token[0], "number"))
            if isinstance(parent, dict):
                parent[key], key = value, None
            else:
                parent.append(value)
            if not isinstance(value, str):
                stack.append(value)
    return stack[0][0]


def _iter_paths_and_types(root: dict) -> Iterator[tuple[str, str]]:
    stack = list(root.items())
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
        yield path, {dict: "object", list: "array"}.get(type(value), value)
