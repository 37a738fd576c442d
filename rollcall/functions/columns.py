"""Small helpers for building columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def exactly(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, however often the result is referenced.

    Catalyst inlines a projected expression into every filter that it pushes down. It does not
    push a filter through the generator that yields the filtered column.
    """
    return explode(array(expr))


def build_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names. Structs compare field by field, nulls first."""
    return struct(*(to_column(value).alias(name) for name, value in fields.items()))


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true."""
    case_expr = F
    for label, condition in cases.items():
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
