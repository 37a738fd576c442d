"""Helpers for normalising and comparing Spark and DuckDB results."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from rollcall.sources.dataset import TABLES, table_path


def records(df) -> list[dict]:
    """Collect a DataFrame as dicts, with timezone-aware timestamps instead of naive local times."""
    return df.toArrow().to_pylist()


def values(df, column: str, order_by: str | None = None) -> list:
    """Return a column's values sorted by `order_by`, which defaults to the column itself."""
    return [
        row[column]
        for row in sorted(records(df), key=lambda row: row[order_by or column])
    ]


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table with PyArrow, bypassing Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, representing each row as sorted (column, value) pairs."""
    return Counter(
        tuple(sorted((name, _to_hashable(v)) for name, v in row.items()))
        for row in rows
    )


def run_reference_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect(config={"threads": 1}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected, label: str = "") -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    message = f"{label}\nunexpected: {str(unexpected[:3])[:1500]}\nmissing: {str(missing[:3])[:1500]}"
    assert (len(unexpected), len(missing)) == (0, 0), message


def brute_force_components(edges) -> set[frozenset]:
    """Compute connected components by merging the endpoints' node sets for each edge."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.9f}")
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return tuple(value) if isinstance(value, list) else value
