"""Strict, typed access to JSON text.

`from_json` is unsuitable here: it coerces numbers to strings, cannot distinguish null from missing
and ignores trailing content after the first value. Spark's VARIANT type preserves the JSON types.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    is_variant_null,
    lit,
    map_entries,
    regexp_substr,
    schema_of_variant,
    sort_array,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from rollcall.functions.columns import first_matching_label, evaluate_once
from rollcall.functions.oversized import (
    NUMBER_KEY,
    restore_long_numbers,
    rewrite_for_parser_limits,
)
from rollcall.session import configure


@dataclass(frozen=True)
class Json:
    """A path into a parsed JSON document. Accessors return null on a type mismatch."""

    document: Column
    path: str = "$"

    def member(self, dotted_keys: str) -> "Json":
        return Json(self.document, f"{self.path}.{dotted_keys}")

    def element(self, index: int) -> "Json":
        return Json(self.document, f"{self.path}[{index}]")

    def value(self) -> Column:
        """Return the value as a VARIANT of any type, or null if it is missing."""
        return self._as("variant")

    def is_null(self) -> Column:
        """Return true for an explicit JSON null and false for a missing value."""
        return is_variant_null(self.value())

    def is_object(self) -> Column:
        return self._as("struct<>").isNotNull() & self._long_number().isNull()

    def type_name(self) -> Column:
        """Return the JSON type: `object`, `array`, `string`, `number`, `boolean` or `null`."""
        cases = {
            "string": self.text().isNotNull(),
            "object": self.is_object(),
            "array": self.elements().isNotNull(),
            "null": self.is_null(),
            "boolean": self._type() == "BOOLEAN",
        }
        return first_matching_label(cases, "number")

    def printed(self) -> Column:
        """Serialize the value as JSON text."""
        return restore_long_numbers(to_json(self.value()))

    def text(self) -> Column:
        """Return a string value. The binary cast rejects other types; a string cast would not."""
        return self._as("binary").cast("string")

    def integer(self) -> Column:
        """Return a 64-bit integer, or null if the number overflows or has a fraction or exponent."""
        return self.digits().try_cast("bigint")

    def digits(self) -> Column:
        """Return an integer of any length as a string."""
        long_integer = regexp_substr(self._long_number(), lit(r"^-?\d++$"))
        return when(self._type() == "BIGINT", self._as("string")).otherwise(
            long_integer
        )

    def entries(self) -> Column:
        """Return the `key` and `value` of each member of an object."""
        return when(self.is_object(), map_entries(self._as("map<string, variant>")))

    def elements(self) -> Column:
        """Return the elements of an array, each of which can be wrapped in its own `Json`."""
        return self._as("array<variant>")

    def texts(self) -> Column:
        """Return the array if it is non-empty and contains only strings."""
        values = self._as("array<string>")
        has_no_nulls = get(sort_array(values), 0).isNotNull()
        return when((self._type() == "ARRAY<STRING>") & has_no_nulls, values)

    def _as(self, data_type: str) -> Column:
        return try_variant_get(self.document, self.path, data_type)

    def _long_number(self) -> Column:
        return self.member(NUMBER_KEY).text()

    def _type(self) -> Column:
        return schema_of_variant(self.value())


def parse_json(
    df: DataFrame, text: Column, output_col: str = "document"
) -> tuple[DataFrame, Json]:
    """Parse `text` into `output_col` and return the DataFrame and the document root.

    The column is null unless `text` is exactly one JSON value. Spark's parser stops after the
    first value, so to detect trailing content the text is wrapped in an array with its hash as a
    sentinel, which must parse as the next element.
    """
    configure(df.sparkSession)
    df = rewrite_for_parser_limits(df.withColumn(output_col, text), output_col)
    sentinel = xxhash64(text)
    value = col(output_col)
    wrapped_json = concat(lit("["), value, lit(","), sentinel.cast("string"), lit("]"))
    sentinel_matches = try_variant_get(value, "$[2]", "bigint") == sentinel
    df = df.withColumn(output_col, evaluate_once(try_parse_json(wrapped_json)))
    return df.withColumn(
        output_col, evaluate_once(when(sentinel_matches, value))
    ), Json(value).element(1)
