"""Text expressions shared by the quality rules and user analytics."""

import unicodedata
from string import ascii_letters, digits, punctuation

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring_index,
    translate,
    when,
)

from rollcall.functions.columns import ColumnOrName, to_column

ASCII_SPACE = " \t\n\x0b\f\r"


def is_null_or_empty(text: ColumnOrName) -> Column:
    """Return true for null or the empty string. Whitespace does not count as empty."""
    return to_column(text).isNull() | (to_column(text) == "")


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def trim_whitespace(text: ColumnOrName) -> Column:
    return btrim(text, lit(ASCII_SPACE))


def address(email: ColumnOrName = "email") -> Column:
    """Return the lowercased email, used to identify a person since every sign-up gets a new id."""
    return lower(email)


def email_domain(email: ColumnOrName = "email") -> Column:
    """Return the lowercased text after the last @, or null if there is no @."""
    return when(to_column(email).contains("@"), lower(substring_index(email, "@", -1)))


def normalize_phone_number(phone: ColumnOrName = "phone") -> Column:
    """Return only the ASCII digits of a phone number, or null if it has none."""
    # `translate` is several times faster than the regex, so use it to strip most non-digits first.
    return null_if_empty(
        regexp_replace(translate(phone, f"{punctuation} ", ""), "[^0-9]+", "")
    )


def shape(text: ColumnOrName) -> Column:
    """Return a format mask: ASCII digits become 9, ASCII letters A, and the rest is unchanged."""
    return translate(
        text, digits + ascii_letters, "9" * len(digits) + "A" * len(ascii_letters)
    )


def normalize_nfc(text: ColumnOrName) -> Column:
    """Apply Unicode NFC normalization with a UDF, since Spark has no built-in function for it."""

    def normalize(values: pa.Array) -> pa.Array:
        normalized = [
            value and unicodedata.normalize("NFC", value)
            for value in values.to_pylist()
        ]
        return pa.array(normalized, values.type)

    return arrow_udf(normalize, "string")(text)
