"""Rewrite valid JSON that Spark's parser would reject or parse with a loss of precision.

The parser fails at 1,000 levels of nesting, numbers of 1,000 digits and keys of 50,000 characters,
and keeps only 38 digits of precision. Each rewrite is guarded by a cheap check that skips typical
input, and none of them changes whether the JSON is valid.
"""

from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    flatten,
    floor,
    greatest,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    transform,
    when,
)

from rollcall.functions.columns import build_struct

# A long number becomes an object mapping NUMBER_KEY to its literal as a string, and an oversized
# key is replaced with OVERSIZED_KEY. The random suffixes prevent collisions with document keys.
NUMBER_KEY = f"number_{uuid4().hex}"
OVERSIZED_KEY = f"key_{uuid4().hex}"

# Arrays and objects nested deeper than this are validated, then read as empty arrays.
READABLE_DEPTH = 900

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_LONG_NUMBER = rf"(?=[\w.+-]*?\d{{19}}){_NUMBER}(?![\w.+-])"
_LONG_KEY = r'"(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4}){25000,}+"(?=\s*+:)'
_UP_TO_A_BRACKET = rf'(?s)(?:{_STRING}|[^\[\]{{}}"])*+(?:[\[\]{{}}]|.*+)'


def rewrite_for_parser_limits(rows: DataFrame, name: str) -> DataFrame:
    """Rewrite the JSON in column `name` as two array elements, `[subtrees],text`.

    The first holds any subtrees extracted for exceeding the depth limit, and is usually empty.
    """
    for rewrite_expr in _build_rewrite_expressions(name, READABLE_DEPTH):
        rows = rows.withColumn(name, rewrite_expr)
    return rows


def restore_long_numbers(json_text: Column) -> Column:
    return regexp_replace(json_text, rf'\{{"{NUMBER_KEY}":"([^"]++)"\}}', "$1")


@cache
def _build_rewrite_expressions(name: str, band_depth: int) -> tuple[Column, ...]:
    """Build the rewrite expressions. Cached because this takes hundreds of JVM calls."""
    text = col(name)
    size_bytes = octet_length(text)
    numbers_wrapped = _replace_tokens(text, _LONG_NUMBER, f'{{"{NUMBER_KEY}":"$2"}}')
    keys_replaced = _replace_tokens(text, _LONG_KEY, f'"{OVERSIZED_KEY}"')
    may_exceed_depth = (size_bytes > 2 * band_depth) & (
        regexp_count(text, lit(r"[\[{]")) > band_depth
    )
    unsplit_text = concat(lit("[],"), text)
    return (
        when(text.rlike(r"\d{19}"), numbers_wrapped).otherwise(text),
        when(size_bytes > 50_000, keys_replaced).otherwise(text),
        when(may_exceed_depth, _split_by_depth(text, band_depth)).otherwise(
            unsplit_text
        ),
    )


def _replace_tokens(text: Column, token_pattern: str, replacement: str) -> Column:
    """Replace matching tokens, scanning from the start to avoid matches inside string literals."""
    skip_pattern = rf'(?!{token_pattern})(?:{_STRING}|[\w.+-]++|[^"])'
    return regexp_replace(
        text, rf"\G((?:{skip_pattern})*+)({token_pattern})", f"$1{replacement}"
    )


def _split_by_depth(text: Column, band_depth: int) -> Column:
    """Split the JSON into bands of nesting depth, leaving `[]` for each extracted subtree."""

    def tag_fragment(fragment: Column, position: Column) -> Column:
        return build_struct(
            place=position, piece=fragment, opens=right(fragment, lit(1)).isin("[", "{")
        )

    def assign_band(depth: Column, position: Column, fragment: Column) -> Column:
        band = greatest(floor((depth - 1) / band_depth), lit(0))
        return build_struct(shallowness=-band, place=position, piece=fragment)

    # Derive depth from a bracket's overall index and its index among opening or closing brackets.
    def handle_open_bracket(item: Column, open_index: Column) -> Column:
        position, fragment = item["place"], item["piece"]
        depth = 2 * open_index - position
        parent_fragment = concat(left(fragment, length(fragment) - 1), lit("[]"))
        child_fragment = concat(lit(","), right(fragment, lit(1)))
        split = array(
            assign_band(depth, position, parent_fragment),
            assign_band(depth + 1, position, child_fragment),
        )
        enters_band = (depth > 0) & (depth % band_depth == 0)
        return when(enters_band, split).otherwise(
            array(assign_band(depth, position, fragment))
        )

    def handle_close_bracket(item: Column, close_index: Column) -> Column:
        return assign_band(
            item["place"] - 2 * close_index, item["place"], item["piece"]
        )

    items = transform(regexp_extract_all(text, lit(_UP_TO_A_BRACKET), 0), tag_fragment)
    fragments = concat(
        flatten(
            transform(F.filter(items, lambda item: item["opens"]), handle_open_bracket)
        ),
        transform(F.filter(items, lambda item: ~item["opens"]), handle_close_bracket),
        array(assign_band(lit(0), lit(-1), lit("],"))),
    )
    return concat(lit("[0"), array_join(sort_array(fragments)["piece"], ""))
